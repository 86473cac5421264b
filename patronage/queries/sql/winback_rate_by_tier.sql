WITH facts AS (
    SELECT
        *,
        max(order_date) OVER () AS anchor,
        lead(order_date) OVER purchases AS next_date,
        sum(order_revenue) OVER purchases AS worth
    FROM {{fact_customer_orders}}
    WINDOW purchases AS (PARTITION BY customer_id ORDER BY order_number)
)
SELECT
    if(worth >= 3000, 'High Value', if(worth >= 1000, 'Mid Value', 'Low Value')) AS value_segment,
    within_days,
    count(*) AS lapses,
    count(*) FILTER (next_date - order_date <= 90 + within_days) AS returns,
    {{100 * returns over lapses to 2 places}}::DECIMAL(5, 2) AS return_pct
FROM facts
JOIN (VALUES (30), (90), (180), (365)) AS horizons (within_days)
    ON anchor - order_date >= 90 + within_days
WHERE customer_id IS NOT NULL AND (next_date - order_date <= 90) IS NOT TRUE
GROUP BY value_segment, within_days
