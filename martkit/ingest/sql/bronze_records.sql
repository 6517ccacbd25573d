-- The validly dated records of the nine tables, each as a list of its readable values.
-- uses: parsed_cells
SELECT
    table_name,
    file_id,
    load_day,
    load_day = last_day AS is_latest,
    list(if(data_type = 'string' OR number IS NOT NULL, text, NULL) ORDER BY position) AS v
FROM parsed_cells
JOIN (SELECT table_name, max(load_day) AS last_day FROM parsed_files GROUP BY ALL)
    USING (table_name)
WHERE load_day IS NOT NULL
GROUP BY table_name, file_id, load_day, last_day, record_number
