WITH scored AS (
    SELECT *, count(*) OVER () AS n
    FROM {{customer_figures}}
    WHERE last_order_date IS NOT NULL AND total_revenue IS NOT NULL
)
SELECT
    customer_id, last_order_date, total_orders, total_revenue,
    (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // n)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // n)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // n)::INTEGER AS monetary_score
FROM scored
