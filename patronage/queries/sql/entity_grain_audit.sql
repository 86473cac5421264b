WITH sizes AS (
    SELECT 'orders' AS entity, count(*) AS n FROM {{entity_orders}} GROUP BY order_id
    UNION ALL
    SELECT 'customers', count(*) FROM {{entity_customers}} GROUP BY customer_id
    UNION ALL
    SELECT 'products', count(*) FROM {{entity_products}} GROUP BY product_id
    UNION ALL
    SELECT 'order_items', count(*) FROM {{entity_order_items}} GROUP BY order_id, product_id
)
SELECT
    entity,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    count(n) AS key_count,
    count(*) FILTER (n > 1) AS violating_keys
FROM (VALUES ('orders'), ('customers'), ('products'), ('order_items')) AS entities (entity)
LEFT JOIN sizes USING (entity)
GROUP BY entity
