SELECT customer_status, count(*) AS count FROM {{dim_customers}} GROUP BY ALL
