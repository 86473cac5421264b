WITH days AS (
    SELECT DISTINCT customer_id, order_date
    FROM line_feed
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT
    customer_id,
    order_date AS last_order_date,
    order_date + 91 AS churn_date,
    lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS returned_date
FROM days
QUALIFY (SELECT max(order_date) FROM line_feed) - order_date > 90
    AND (returned_date - order_date <= 90) IS NOT TRUE
