SELECT
    count(*) AS customers,
    count(*) FILTER (total_orders = 1) AS one_time_customers,
    {{100 * one_time_customers over customers to 2 places}}::DECIMAL(5, 2) AS one_time_pct
FROM {{customer_behavior_summary}}
