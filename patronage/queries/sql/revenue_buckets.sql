SELECT
    customer_id,
    total_revenue,
    (ntile(5) OVER by_value)::INTEGER AS revenue_bucket
FROM {{customer_behavior_summary}}
WINDOW by_value AS (ORDER BY total_revenue DESC NULLS FIRST, customer_id)
