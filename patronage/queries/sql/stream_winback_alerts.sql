SELECT
    customer_id, last_order_date, total_revenue,
    min(order_date) AS returned_date,
    count(DISTINCT order_id) AS new_orders,
    coalesce(sum(sales), 0)::DECIMAL(20, 2) AS new_revenue
FROM (SELECT DISTINCT * FROM {{at_risk_high_value}}) JOIN {{stream_line_dedup}} USING (customer_id)
WHERE order_id IS NOT NULL
    AND order_date IS NOT NULL
    AND (last_order_date IS NULL OR order_date > last_order_date)
GROUP BY ALL
