SELECT DISTINCT product_id, product_name, category, sub_category FROM order_lines
