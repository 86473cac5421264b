WITH facts AS {{fact_customer_orders}},
steps (step_no, layer, row_count, amount) AS (
    SELECT 1, 'staging', count(*), sum(sales) FROM order_lines
    UNION ALL
    SELECT 2, 'keyed_lines', count(*), sum(sales) FROM order_lines
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    UNION ALL
    SELECT 3, 'fact', count(*), sum(order_revenue) FROM facts
    UNION ALL
    SELECT 4, 'customer_facts', count(*), sum(order_revenue) FROM facts
    WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 5, 'summary', count(*), sum(total_revenue) FROM {{customer_behavior_summary}}
)
SELECT
    step_no, layer, row_count,
    coalesce(amount, 0)::DECIMAL(38, 2) AS revenue,
    revenue - lag(revenue) OVER (ORDER BY step_no) AS revenue_change
FROM steps
