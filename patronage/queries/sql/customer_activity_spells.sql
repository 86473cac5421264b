WITH facts AS (
    SELECT
        *,
        max(order_date) OVER () AS anchor,
        1 + count(*) FILTER (days_since_last_order > 90)
            OVER (PARTITION BY customer_id ORDER BY order_number) AS spell
    FROM {{fact_customer_orders}}
)
SELECT
    customer_id,
    spell::INTEGER AS spell_no,
    min(order_date) AS start_date,
    max(order_date) AS end_date,
    count(*) AS order_count,
    coalesce(sum(order_revenue), 0)::DECIMAL(30, 2) AS revenue,
    first(days_since_last_order ORDER BY order_number) AS idle_days_before,
    anchor - end_date <= 90 AS is_open
FROM facts
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id, spell, anchor
