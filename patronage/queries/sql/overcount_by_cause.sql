WITH actual AS (
    SELECT
        order_id,
        count(product_id) > count(DISTINCT product_id) AS repeats_product,
        count(product_id) < count(*) AS lacks_product,
        sum(sales) AS sold
    FROM order_lines
    GROUP BY order_id
),
headers AS (SELECT order_id, count(*) > 1 AS varies_header FROM {{entity_orders}} GROUP BY ALL),
base AS (SELECT order_id, sum(order_revenue) AS reported FROM {{order_level_base}} GROUP BY ALL)
SELECT
    varies_header,
    repeats_product,
    lacks_product,
    count(*) AS orders,
    coalesce(sum(sold), 0)::DECIMAL(30, 2) AS true_revenue,
    coalesce(sum(reported), 0)::DECIMAL(30, 2) AS reported_revenue,
    reported_revenue - true_revenue AS overstated_by
FROM actual JOIN headers USING (order_id) LEFT JOIN base USING (order_id)
GROUP BY varies_header, repeats_product, lacks_product
