SELECT doc_id,
    len([v FOR v IN regexp_extract_all(
        body, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Z0-9+/_.=-]+)', 2
    ) IF length(v) >= 6]) AS n_assign,
    len([v FOR v IN regexp_extract_all(body, 'AKIA[A-Z0-9]+') IF length(v) >= 20]) AS n_access,
    len([v FOR v IN regexp_extract_all(body, '[0-9a-f]+') IF length(v) >= 24]) AS n_hex
FROM (SELECT doc_id, ifnull(text, '') AS body FROM documents)
