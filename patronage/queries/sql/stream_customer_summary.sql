SELECT
    customer_id,
    count(DISTINCT order_id) AS total_orders,
    coalesce(sum(sales), 0)::DECIMAL(30, 2) AS total_revenue,
    {{total_revenue over total_orders to 2 places}}::DECIMAL(20, 2) AS avg_order_value,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    if(
        total_revenue >= 3000, 'High Value', if(total_revenue >= 1000, 'Mid Value', 'Low Value')
    ) AS value_segment
FROM {{stream_line_dedup}}
WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
GROUP BY customer_id
