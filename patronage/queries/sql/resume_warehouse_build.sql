WITH order_lines AS {{stage_clean}}
FROM {{dim_customers}}
