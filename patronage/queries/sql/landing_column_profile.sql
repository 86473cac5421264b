WITH cells AS (
    SELECT * FROM landed_lines
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (load_id))))
),
faults AS (
    SELECT load_id, column_name, count(*) AS malformed
    FROM (SELECT load_id, unnest(split(reject_reason, ',')) AS column_name FROM {{stage_tolerant}})
    GROUP BY ALL
)
SELECT
    load_id,
    column_name,
    count(*) AS row_count,
    count(*) - count(content) AS null_values,
    count(*) FILTER (content = '') AS empty_values,
    coalesce(max(malformed), 0) AS malformed_values,
    count(DISTINCT content) AS distinct_values,
    max(length(content))::INTEGER AS max_length
FROM cells LEFT JOIN faults USING (load_id, column_name)
GROUP BY load_id, column_name
