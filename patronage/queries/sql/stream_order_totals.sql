SELECT
    customer_id,
    order_id,
    min(order_date) AS order_date,
    sum(sales)::DECIMAL(20, 2) AS order_revenue,
    sum(quantity)::BIGINT AS total_quantity,
    sum(sales * discount)::DECIMAL(25, 4) AS discount_amount,
    sum(profit)::DECIMAL(20, 2) AS profit,
    count(*) AS line_count
FROM {{stream_line_dedup}}
WHERE order_id IS NOT NULL
GROUP BY customer_id, order_id
