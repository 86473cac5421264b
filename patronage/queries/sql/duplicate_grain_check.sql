SELECT customer_id, order_id, count(*) AS count
FROM {{fact_customer_orders}}
GROUP BY ALL
HAVING count > 1
