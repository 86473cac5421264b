-- The typed lines of the export files that have no broken record and no malformed value.
WITH landed_lines AS (SELECT * RENAME (file_id AS load_id) FROM {{ingest_raw_csv}})
SELECT * EXCLUDE (load_id) FROM {{stage_clean}}
