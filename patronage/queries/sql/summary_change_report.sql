SELECT DISTINCT
    customer_id,
    earlier.customer_status AS old_status,
    later.customer_status AS new_status,
    earlier.value_segment AS old_value_segment,
    later.value_segment AS new_value_segment,
    earlier.total_revenue AS old_revenue,
    later.total_revenue AS new_revenue
FROM {{summary_incremental_refresh}} AS later
LEFT JOIN {{customer_behavior_summary}} AS earlier USING (customer_id)
WHERE old_status IS DISTINCT FROM new_status
    OR old_value_segment IS DISTINCT FROM new_value_segment
