SELECT
    (SELECT count(*) FROM {{entity_orders}}) AS orders,
    (SELECT count(*) FROM {{entity_customers}}) AS customers,
    (SELECT count(*) FROM {{entity_products}}) AS products,
    (SELECT count(*) FROM {{entity_order_items}}) AS order_items
