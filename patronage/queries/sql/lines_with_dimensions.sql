SELECT
    row_id, order_id, order_date, sales, quantity, discount, profit,
    versions.customer_id, version_no, versions.customer_name, versions.segment,
    products.product_id, products.category,
    country, region, state, city, postal_code
FROM order_lines AS lines
LEFT JOIN {{customer_attribute_history}} AS versions
    ON lines.customer_id = versions.customer_id
    AND order_date >= valid_from
    AND order_date < coalesce(valid_to, 'infinity')
LEFT JOIN {{dim_products}} AS products ON lines.product_id = products.product_id
