WITH trimmed AS (
    SELECT
        *,
        trim(
            COLUMNS('^(row_id|order_date|ship_date|sales|quantity|discount|profit)$'),
            ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)
        ) AS "bare_\1"
    FROM landed_lines
),
typed AS (
    SELECT
        *,
        TRY_CAST(
            regexp_extract(COLUMNS('^bare_(row_id|quantity)$'), '^[+-]?[0-9]+$') AS BIGINT
        ) AS "whole_\1",
        TRY_CAST(
            regexp_extract(
                COLUMNS('^bare_(sales|discount|profit)$'),
                '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
            ) AS DECIMAL(18, 2)
        ) AS "number_\1",
        try_strptime(
            regexp_extract(
                translate(COLUMNS('^bare_(order_date|ship_date)$'), '/.', '--'),
                '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$'
            ),
            '%d-%m-%Y'
        )::DATE AS "day_\1"
    FROM trimmed
),
fitted AS (
    SELECT
        *,
        whole_row_id AS new_row_id,
        CASE WHEN year(day_order_date) > 0 THEN day_order_date END AS new_order_date,
        CASE WHEN year(day_ship_date) > 0 THEN day_ship_date END AS new_ship_date,
        TRY_CAST(number_sales AS DECIMAL(10, 2)) AS new_sales,
        TRY_CAST(whole_quantity AS INTEGER) AS new_quantity,
        TRY_CAST(number_discount AS DECIMAL(4, 2)) AS new_discount,
        TRY_CAST(number_profit AS DECIMAL(10, 2)) AS new_profit
    FROM typed
)
SELECT
    load_id, new_row_id AS row_id, order_id, new_order_date AS order_date,
    new_ship_date AS ship_date, ship_mode, customer_id, customer_name, segment, country, city,
    state, postal_code, region, product_id, category, sub_category, product_name,
    new_sales AS sales, new_quantity AS quantity, new_discount AS discount, new_profit AS profit,
    nullif(concat_ws(
        ',',
        CASE WHEN fitted.row_id IS NOT NULL AND new_row_id IS NULL THEN 'row_id' END,
        CASE WHEN fitted.order_date IS NOT NULL AND new_order_date IS NULL THEN 'order_date' END,
        CASE WHEN fitted.ship_date IS NOT NULL AND new_ship_date IS NULL THEN 'ship_date' END,
        CASE WHEN fitted.sales IS NOT NULL AND new_sales IS NULL THEN 'sales' END,
        CASE WHEN fitted.quantity IS NOT NULL AND new_quantity IS NULL THEN 'quantity' END,
        CASE WHEN fitted.discount IS NOT NULL AND new_discount IS NULL THEN 'discount' END,
        CASE WHEN fitted.profit IS NOT NULL AND new_profit IS NULL THEN 'profit' END
    ), '') AS reject_reason
FROM fitted
