SELECT
    variants.*, first_order_date, last_order_date, total_orders,
    (anchor - first_order_date)::INTEGER AS customer_age_days,
    customer_status
FROM {{entity_customers}} AS variants JOIN {{customer_figures}} USING (customer_id)
