WITH triples AS (
    SELECT line.customer_id, header.order_date, item.*
    FROM order_lines AS line
    JOIN {{entity_order_items}} AS item USING (order_id, product_id)
    JOIN {{entity_orders}} AS header USING (order_id)
)
SELECT
    customer_id,
    order_id,
    order_date,
    sum(sales)::DECIMAL(20, 2) AS order_revenue,
    sum(quantity)::BIGINT AS total_quantity,
    sum(sales * discount)::DECIMAL(25, 4) AS discount_amount,
    sum(profit)::DECIMAL(20, 2) AS profit
FROM triples
GROUP BY ALL
