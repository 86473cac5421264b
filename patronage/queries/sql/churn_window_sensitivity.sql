WITH buyers AS (
    SELECT
        customer_id,
        max(max(order_date)) OVER () - max(order_date) AS idle_days,
        sum(order_revenue) AS revenue,
        max(days_since_last_order) AS longest_gap
    FROM {{fact_customer_orders}}
    GROUP BY customer_id
)
SELECT
    churn_days,
    count(customer_id) FILTER (idle_days <= churn_days) AS active_customers,
    count(customer_id) - active_customers AS churned_customers,
    coalesce(sum(revenue) FILTER ((idle_days <= churn_days) IS NOT TRUE), 0)::DECIMAL(30, 2)
        AS churned_revenue,
    count(customer_id) FILTER (longest_gap > churn_days) AS returned_customers
FROM (VALUES (30), (60), (90), (120), (180), (365)) AS candidates (churn_days)
LEFT JOIN buyers ON customer_id IS NOT NULL
GROUP BY churn_days
