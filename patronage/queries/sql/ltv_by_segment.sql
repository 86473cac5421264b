SELECT
    segment,
    {{sum(total_revenue) over count(total_revenue) to 2 places}}::DECIMAL(30, 2) AS avg_ltv
FROM {{customer_behavior_summary}} JOIN {{dim_customers}} USING (customer_id)
GROUP BY segment
