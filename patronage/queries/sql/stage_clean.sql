SELECT * EXCLUDE (reject_reason)
FROM {{stage_tolerant}}
QUALIFY count(reject_reason) OVER (PARTITION BY load_id) = 0
