WITH placed AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {{cohort_orders}}
)
SELECT
    cohort_month, month_offset, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    {{100 * active_customers over cohort_size to 2 places}}::DECIMAL(5, 2) AS retention_pct
FROM placed
GROUP BY cohort_month, month_offset, cohort_size
