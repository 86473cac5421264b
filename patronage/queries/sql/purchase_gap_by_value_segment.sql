WITH gaps AS (
    SELECT value_segment, avg_days_between_orders AS gap FROM {{customer_behavior_summary}}
)
SELECT value_segment, {{sum(gap) over count(gap) to 1 place}}::DECIMAL(11, 1) AS avg_purchase_gap
FROM gaps
GROUP BY value_segment
