-- For every day of the history and every customer known by then: days since their last purchase.
WITH days AS (SELECT DISTINCT customer_id, order_date FROM {{dated_customer_lines}}),
stretches AS (
    SELECT
        *,
        coalesce(
            lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date),
            max(order_date) OVER () + 1
        ) - order_date AS length
    FROM days
)
SELECT customer_id, order_date + idle_days::INTEGER AS day, idle_days
FROM (SELECT *, unnest(range(length)) AS idle_days FROM stretches)
