SELECT * FROM (${build_fact})
