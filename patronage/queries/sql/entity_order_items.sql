SELECT order_id, product_id, sales, quantity, discount, profit FROM order_lines
