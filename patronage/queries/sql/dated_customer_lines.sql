FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
