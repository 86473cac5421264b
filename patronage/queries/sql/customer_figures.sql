-- One row per known customer, with everything that the dimension and the summary show.
WITH facts AS (SELECT *, max(order_date) OVER () AS anchor FROM {{fact_customer_orders}})
SELECT
    customer_id,
    anchor,
    count(*) AS total_orders,
    sum(order_revenue)::DECIMAL(30, 2) AS total_revenue,
    count(order_revenue) AS revenue_count,
    sum(days_since_last_order) AS gap_sum,
    count(days_since_last_order) AS gap_count,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    if(anchor - last_order_date <= 90, 'Active', 'Churned') AS customer_status,
    if(
        total_revenue >= 3000, 'High Value', if(total_revenue >= 1000, 'Mid Value', 'Low Value')
    ) AS value_segment
FROM facts
WHERE customer_id IS NOT NULL
GROUP BY customer_id, anchor
