WITH order_lines AS {{exported_lines}}
FROM {{customer_behavior_summary}}
