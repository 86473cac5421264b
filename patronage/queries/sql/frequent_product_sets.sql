WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, product_id
    FROM order_lines
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
threshold AS (SELECT greatest(5, count(DISTINCT order_id) * 0.0005) FROM items),
occurrences AS (
    SELECT order_id, [product_id] AS product_ids
    FROM items
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM threshold)
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM occurrences JOIN items USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= (FROM threshold)
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS basket_count
FROM occurrences
WHERE len(product_ids) > 1
GROUP BY product_ids
