SELECT DISTINCT
    customer_id, summary.total_orders, summary.total_revenue, customer_status, value_segment,
    date_trunc('month', first_order_date)::DATE AS cohort_month,
    recency_score, frequency_score, monetary_score, churn_date,
    coalesce(spells, 0) AS spell_count,
    customer_id IN (SELECT customer_id FROM {{top_ltv_customers}}) AS is_top_ltv
FROM {{customer_behavior_summary}} AS summary
LEFT JOIN {{rfm_scores}} USING (customer_id)
LEFT JOIN {{overdue_high_value}} USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS spells FROM {{customer_activity_spells}} GROUP BY ALL
) USING (customer_id)
