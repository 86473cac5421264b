WITH kinds AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start,
        if(customer_id IS NULL, 'guest', if(is_first_order, 'first', 'repeat')) AS order_kind,
        count(*) AS order_count,
        count(DISTINCT customer_id) AS customers,
        coalesce(sum(order_revenue), 0)::DECIMAL(30, 2) AS revenue,
        coalesce(sum(discount_amount), 0)::DECIMAL(35, 4) AS discount_amount,
        coalesce(sum(profit), 0)::DECIMAL(30, 2) AS profit,
        sum(revenue) OVER (PARTITION BY month_start) AS of_month
    FROM {{fact_customer_orders}}
    WHERE order_date IS NOT NULL
    GROUP BY month_start, order_kind
)
SELECT
    * EXCLUDE (of_month),
    {{100 * revenue over of_month to 2 places}}::DECIMAL(18, 2) AS revenue_pct
FROM kinds
