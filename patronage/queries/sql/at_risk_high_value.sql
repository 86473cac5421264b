FROM {{customer_behavior_summary}}
WHERE total_revenue >= 3000 AND customer_status = 'Churned'
