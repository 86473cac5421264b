SELECT DISTINCT segment, customer_id, total_revenue, value_segment, customer_status
FROM {{entity_customers}} JOIN {{customer_figures}} USING (customer_id)
