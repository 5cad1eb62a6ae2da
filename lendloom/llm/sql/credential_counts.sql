SELECT doc_id,
       len(list_filter(regexp_extract_all(text,
           '(?i:(password|passwd|secret|token|api_?key))["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)',
           2), lambda value: len(value) >= 6)) AS n_assign,
       len(list_filter(regexp_extract_all(text, 'AKIA[A-Z0-9]+'),
           lambda value: len(value) >= 20)) AS n_access,
       len(list_filter(regexp_extract_all(text, '[0-9a-f]+'),
           lambda value: len(value) >= 24)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
