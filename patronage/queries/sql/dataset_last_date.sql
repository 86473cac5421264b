SELECT max(order_date) AS dataset_last_date FROM {{fact_customer_orders}}
