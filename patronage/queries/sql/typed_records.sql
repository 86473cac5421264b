-- Every data record typed by itself, as a load of its own.
WITH landed_lines AS (
    SELECT struct_pack(file_id, record_no, is_broken) AS load_id, * FROM {{split_records}}
)
SELECT unnest(load_id), * EXCLUDE (load_id) FROM {{stage_tolerant}}
