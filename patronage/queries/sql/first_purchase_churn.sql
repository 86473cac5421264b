SELECT
    count(*) AS customers,
    count(*) FILTER (total_orders = 1 AND customer_status = 'Churned') AS churned_after_first,
    {{100 * churned_after_first over customers to 2 places}}::DECIMAL(5, 2) AS churned_pct
FROM {{customer_behavior_summary}}
