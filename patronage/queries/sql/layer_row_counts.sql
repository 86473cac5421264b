WITH order_lines AS {{stage_clean}}
SELECT 'raw' AS table_name, count(*) AS row_count FROM landed_lines
UNION ALL SELECT 'staging', count(*) FROM order_lines
UNION ALL SELECT 'customers', count(*) FROM {{entity_customers}}
UNION ALL SELECT 'base', count(*) FROM {{order_level_base}}
UNION ALL SELECT 'fact', count(*) FROM {{fact_customer_orders}}
UNION ALL SELECT 'dimension', count(*) FROM {{dim_customers}}
UNION ALL SELECT 'summary', count(*) FROM {{customer_behavior_summary}}
