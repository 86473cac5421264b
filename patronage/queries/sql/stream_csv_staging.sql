SELECT * EXCLUDE (is_broken, reject_reason)
FROM {{typed_records}}
WHERE NOT is_broken AND reject_reason IS NULL
