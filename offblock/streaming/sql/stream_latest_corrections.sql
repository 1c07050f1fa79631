SELECT * FROM (${winning_corrections})
