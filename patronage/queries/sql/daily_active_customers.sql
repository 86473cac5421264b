SELECT
    day AS as_of_date,
    count(*) FILTER (idle_days = 0) AS buyers,
    count(*) FILTER (idle_days <= 90) AS active_customers,
    count(*) FILTER (idle_days > 90) AS churned_customers
FROM {{idle_days_by_day}}
GROUP BY day
