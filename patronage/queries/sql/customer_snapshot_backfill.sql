WITH facts AS (FROM {{order_level_base}} WHERE order_date IS NOT NULL),
days AS (
    SELECT least(last_day(unnest(generate_series(opening, anchor, INTERVAL 1 MONTH))), anchor) AS day
    FROM (SELECT date_trunc('month', min(order_date)) AS opening, max(order_date) AS anchor FROM facts)
)
SELECT
    day AS snapshot_date,
    customer_id,
    count(*) AS total_orders,
    sum(order_revenue)::DECIMAL(30, 2) AS total_revenue,
    max(order_date) AS last_order_date,
    if(day - last_order_date <= 90, 'Active', 'Churned') AS customer_status,
    CASE
        WHEN total_revenue >= 3000 THEN 'High Value'
        WHEN total_revenue >= 1000 THEN 'Mid Value'
        ELSE 'Low Value'
    END AS value_segment
FROM days JOIN facts ON order_date <= day
WHERE customer_id IS NOT NULL
GROUP BY day, customer_id
