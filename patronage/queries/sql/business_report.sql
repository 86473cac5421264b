WITH order_lines AS {{exported_lines}},
answers (question, subject, answer) AS (
    SELECT 'top_ltv_customers', customer_id, total_revenue FROM {{top_ltv_customers}}
    UNION ALL
    SELECT 'one_time_buyers', NULL, * FROM {{one_time_buyers}}
    UNION ALL
    SELECT 'status_distribution', * FROM {{status_distribution}}
    UNION ALL
    SELECT 'purchase_gap_by_value_segment', * FROM {{purchase_gap_by_value_segment}}
    UNION ALL
    SELECT 'ltv_by_segment', * FROM {{ltv_by_segment}}
    UNION ALL
    SELECT 'at_risk_high_value', customer_id, total_revenue FROM {{at_risk_high_value}}
)
SELECT question, subject, answer::DECIMAL(30, 2) AS answer FROM answers
