WITH listings AS (
    SELECT
        product_id, product_name, category, sub_category,
        count(*) OVER (PARTITION BY product_id) AS variants
    FROM order_lines
    GROUP BY product_id, product_name, category, sub_category
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY
            count(*) DESC, product_name NULLS LAST, category NULLS LAST, sub_category NULLS LAST
    ) = 1
),
sold AS (
    SELECT *, count(DISTINCT order_id) OVER (PARTITION BY product_id, customer_id) AS times
    FROM order_lines
)
SELECT
    listings.*,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    coalesce(sum(sales), 0)::DECIMAL(20, 2) AS revenue,
    count(DISTINCT customer_id) AS buyers,
    count(DISTINCT customer_id) FILTER (times > 1) AS repeat_buyers
FROM listings JOIN sold USING (product_id)
GROUP BY ALL
