SELECT * REPLACE (
    (DATE '2025-01-31' - first_order_date)::INTEGER AS customer_age_days,
    if(DATE '2025-01-31' - last_order_date <= 90, 'Active', 'Churned') AS customer_status
)
FROM {{dim_customers}}
