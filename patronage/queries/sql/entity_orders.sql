SELECT DISTINCT
    order_id, order_date, ship_date, ship_mode, country, city, state, postal_code, region
FROM order_lines
