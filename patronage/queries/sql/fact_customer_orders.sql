SELECT
    *,
    row_number() OVER purchases AS order_number,
    (order_date - lag(order_date) OVER purchases)::INTEGER AS days_since_last_order,
    order_number = 1 AS is_first_order
FROM {{order_level_base}}
WINDOW purchases AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
