WITH purchases AS (
    SELECT customer_id, order_id, min(order_date) AS day, coalesce(sum(sales), 0) AS revenue
    FROM (SELECT DISTINCT * FROM order_lines)
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id,
    count(*) AS total_orders,
    sum(revenue)::DECIMAL(30, 2) AS total_revenue,
    {{total_revenue over total_orders to 2 places}}::DECIMAL(20, 2) AS avg_order_value,
    {{max(day) - min(day) over count(day) - 1 to 1 place}}::DECIMAL(11, 1)
        AS avg_days_between_orders,
    min(day) AS first_order_date,
    max(day) AS last_order_date,
    if(
        (SELECT max(order_date) FROM order_lines) - max(day) <= 90, 'Active', 'Churned'
    ) AS customer_status,
    if(
        total_revenue >= 3000, 'High Value', if(total_revenue >= 1000, 'Mid Value', 'Low Value')
    ) AS value_segment
FROM purchases
GROUP BY customer_id
