WITH order_lines AS {{exported_lines}}
SELECT
    year(order_date)::INTEGER AS order_year,
    value_segment,
    customer_status,
    count(*) AS orders,
    sum(order_revenue)::DECIMAL(30, 2) AS revenue
FROM {{fact_customer_orders}} JOIN {{customer_figures}} USING (customer_id)
GROUP BY ALL
