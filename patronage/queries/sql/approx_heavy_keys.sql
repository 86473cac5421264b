WITH cells AS (
    SELECT * FROM (SELECT customer_id, product_id, postal_code FROM order_lines)
    UNPIVOT (key_value FOR column_name IN (customer_id, product_id, postal_code))
),
counted AS (
    SELECT
        column_name,
        key_value,
        count(*) AS approx_lines,
        (SELECT count(*) FROM order_lines) AS total_lines
    FROM cells
    GROUP BY column_name, key_value
)
FROM counted WHERE 200 * approx_lines >= total_lines
