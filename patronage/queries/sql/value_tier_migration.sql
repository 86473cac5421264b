WITH moves AS (
    SELECT
        value_segment AS to_tier,
        customer_status AS to_status,
        anchor - 365 - max(order_date) FILTER (order_date <= anchor - 365) AS old_idle_days,
        sum(order_revenue) FILTER (order_date <= anchor - 365) AS old_revenue,
        sum(order_revenue) FILTER ((order_date <= anchor - 365) IS NOT TRUE) AS added
    FROM {{fact_customer_orders}} JOIN {{customer_figures}} USING (customer_id)
    GROUP BY customer_id, anchor, value_segment, customer_status
)
SELECT
    CASE
        WHEN old_idle_days IS NULL THEN 'New'
        WHEN old_revenue >= 3000 THEN 'High Value'
        WHEN old_revenue >= 1000 THEN 'Mid Value'
        ELSE 'Low Value'
    END AS from_tier,
    if(old_idle_days IS NULL, 'New', if(old_idle_days <= 90, 'Active', 'Churned')) AS from_status,
    to_tier,
    to_status,
    count(*) AS customers,
    coalesce(sum(added), 0)::DECIMAL(30, 2) AS added_revenue
FROM moves
GROUP BY ALL
