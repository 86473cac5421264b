WITH dated AS (
    SELECT DISTINCT
        customer_id, order_id, sub_category,
        min(order_date) OVER (PARTITION BY customer_id, order_id) AS day
    FROM {{dated_customer_lines}}
    WHERE order_id IS NOT NULL AND sub_category IS NOT NULL
),
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY day, order_id) AS n FROM dated
),
moves AS (
    SELECT
        a.customer_id,
        a.sub_category AS from_sub_category,
        b.sub_category AS to_sub_category,
        count(DISTINCT (a.customer_id, a.n)) OVER (PARTITION BY a.sub_category) AS all_steps
    FROM numbered AS a JOIN numbered AS b ON a.customer_id = b.customer_id AND a.n + 1 = b.n
)
SELECT
    from_sub_category,
    to_sub_category,
    count(*) AS step_count,
    count(DISTINCT customer_id) AS customers,
    {{100 * step_count over all_steps to 2 places}}::DECIMAL(5, 2) AS step_pct
FROM moves
GROUP BY from_sub_category, to_sub_category, all_steps
