SELECT
    customer_id, total_orders, total_revenue,
    {{total_revenue over revenue_count to 2 places}}::DECIMAL(20, 2) AS avg_order_value,
    {{gap_sum over gap_count to 1 place}}::DECIMAL(11, 1) AS avg_days_between_orders,
    first_order_date, last_order_date, customer_status, value_segment
FROM {{entity_customers}} JOIN {{customer_figures}} USING (customer_id)
