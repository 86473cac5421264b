-- The dated facts of known customers, placed in their cohort's calendar.
SELECT
    *,
    date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
    date_diff('month', cohort_month, order_date)::INTEGER AS month_offset
FROM {{fact_customer_orders}}
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
