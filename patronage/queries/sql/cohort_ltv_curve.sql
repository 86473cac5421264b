WITH placed AS {{cohort_orders}},
cells AS (
    SELECT
        cohort_month,
        unnest(generate_series(
            0, date_diff('month', cohort_month, (SELECT max(order_date) FROM placed))
        ))::INTEGER AS age
    FROM (SELECT DISTINCT cohort_month FROM placed)
)
SELECT
    cohort_month,
    age AS month_offset,
    count(DISTINCT customer_id) AS cohort_size,
    coalesce(sum(order_revenue) FILTER (placed.month_offset = age), 0)::DECIMAL(30, 2) AS revenue,
    coalesce(sum(order_revenue) FILTER (placed.month_offset <= age), 0)::DECIMAL(30, 2)
        AS cumulative_revenue,
    {{cumulative_revenue over cohort_size to 2 places}}::DECIMAL(30, 2) AS cumulative_ltv
FROM cells JOIN placed USING (cohort_month)
GROUP BY cohort_month, age
