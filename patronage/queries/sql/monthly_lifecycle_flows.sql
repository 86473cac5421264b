WITH checks AS (
    FROM {{idle_days_by_day}} QUALIFY day IN (last_day(day), max(day) OVER ())
),
states AS (
    SELECT
        day,
        idle_days <= 90 AS active,
        lag(active) OVER (PARTITION BY customer_id ORDER BY day) AS was_active
    FROM checks
)
SELECT
    date_trunc('month', day)::DATE AS month_start,
    count(*) FILTER (was_active IS NULL) AS new_customers,
    count(*) FILTER (active AND was_active) AS retained_customers,
    count(*) FILTER (active AND NOT was_active) AS reactivated_customers,
    count(*) FILTER (was_active AND NOT active) AS lost_customers,
    count(*) FILTER (active) AS active_customers,
    count(*) FILTER (NOT active) AS churned_customers
FROM states
GROUP BY ALL
