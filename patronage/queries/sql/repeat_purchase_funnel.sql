WITH steps AS (
    SELECT
        order_number,
        count(*) AS customers,
        lead(count(*), 1, 0) OVER (ORDER BY order_number) AS continued_customers,
        {{sum(order_revenue) over count(order_revenue) to 2 places}} AS order_value,
        {{sum(days_since_last_order) over count(days_since_last_order) to 1 place}} AS gap
    FROM {{fact_customer_orders}}
    WHERE customer_id IS NOT NULL
    GROUP BY order_number
)
SELECT
    order_number, customers, continued_customers,
    {{100 * continued_customers over customers to 2 places}}::DECIMAL(5, 2) AS continued_pct,
    order_value::DECIMAL(20, 2) AS avg_order_value,
    gap::DECIMAL(11, 1) AS avg_gap_days
FROM steps
