SELECT * EXCLUDE (record_no, is_broken)
FROM {{split_records}}
QUALIFY NOT bool_or(is_broken) OVER (PARTITION BY file_id)
