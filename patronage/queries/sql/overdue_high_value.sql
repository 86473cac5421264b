SELECT DISTINCT
    customer_id, total_revenue, avg_days_between_orders, last_order_date, idle_days,
    last_order_date + 91 AS churn_date
FROM (
    SELECT *, ({{dataset_last_date}} - last_order_date)::INTEGER AS idle_days
    FROM {{customer_behavior_summary}}
)
WHERE total_revenue >= 3000 AND idle_days <= 90 AND idle_days > avg_days_between_orders
