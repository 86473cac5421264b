WITH facts AS (SELECT *, max(order_date) OVER () AS anchor FROM {{fact_customer_orders}}),
cases AS (
    SELECT
        max(days_since_last_order) FILTER (order_number = 2) AS wait,
        coalesce(wait, anchor - min(order_date))::INTEGER AS duration_days
    FROM facts
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id, anchor
),
durations AS (
    SELECT
        duration_days,
        (sum(count(*)) OVER (ORDER BY duration_days DESC))::BIGINT AS at_risk,
        count(wait) AS reordered,
        count(*) - count(wait) AS censored
    FROM cases
    GROUP BY duration_days
)
SELECT *, product(1 - reordered / at_risk) OVER (ORDER BY duration_days) AS survival
FROM durations
