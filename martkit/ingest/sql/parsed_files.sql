-- Every delivered file with its records, each a list of unquoted fields.
SELECT
    file_id,
    load_date,
    CASE WHEN regexp_full_match(load_date, '\d{4}-\d\d-\d\d')
        THEN try_cast(load_date AS DATE) END AS load_day,
    table_name,
    strlen(content) AS bytes,
    content = '' OR len(string_split(content, '"')) % 2 = 0 AS broken,
    [
        [
            if(f[1] = '"', replace(regexp_replace(f, '^"|"$', '', 'g'), '""', '"'), f)
            FOR f IN regexp_extract_all(',' || r, ',((?:[^",]|"[^"]*"?)*)', 1)
        ]
        FOR r IN regexp_extract_all(content, '((?:[^"\n]|"[^"]*"?)*?)(?:\r?\n|$)', 1) IF r <> ''
    ] AS records
FROM csv_files
