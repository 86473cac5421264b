SELECT
    count(*) AS fact_rows,
    count(*) FILTER (is_first_order) AS first_orders,
    count(days_since_last_order) FILTER (is_first_order) AS first_orders_with_gap
FROM {{fact_customer_orders}}
