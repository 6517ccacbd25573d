-- The records after the header of every sound file.
-- uses: parsed_files
SELECT
    file_id, load_date, load_day, table_name,
    unnest(range(1, len(records))) AS record_number,
    unnest(records[2:]) AS fields
FROM parsed_files
WHERE NOT broken
