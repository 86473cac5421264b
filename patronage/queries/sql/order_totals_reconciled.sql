WITH actual AS (
    SELECT
        customer_id, order_id, order_date,
        sum(sales)::DECIMAL(20, 2) AS order_revenue,
        sum(quantity)::BIGINT AS total_quantity,
        sum(sales * discount)::DECIMAL(25, 4) AS discount_amount,
        sum(profit)::DECIMAL(20, 2) AS profit
    FROM order_lines
    GROUP BY ALL
)
SELECT
    actual.*,
    if(base.order_id IS NULL, 0, base.order_revenue)::DECIMAL(20, 2) AS reported_revenue,
    (reported_revenue - actual.order_revenue)::DECIMAL(21, 2) AS overstated_by
FROM actual
LEFT JOIN {{order_level_base}} AS base
    ON actual.order_id = base.order_id
    AND actual.customer_id IS NOT DISTINCT FROM base.customer_id
    AND actual.order_date IS NOT DISTINCT FROM base.order_date
