WITH RECURSIVE identities AS (
    SELECT DISTINCT customer_id, translate(lower(customer_name), 'ς ', 'σ') AS name, postal_code
    FROM order_lines
    WHERE customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS member, b.customer_id AS other
    FROM identities AS a JOIN identities AS b USING (name, postal_code)
    WHERE name <> '' AND postal_code <> ''
),
reached AS (
    SELECT customer_id, customer_id AS member FROM identities
    UNION
    SELECT customer_id, other FROM reached JOIN links USING (member)
),
spending AS (SELECT customer_id AS member, sum(sales) AS sales FROM order_lines GROUP BY ALL)
SELECT
    customer_id,
    min(member) AS group_id,
    count(*) AS group_size,
    coalesce(sum(sales), 0)::DECIMAL(30, 2) AS group_sales
FROM reached JOIN spending USING (member)
GROUP BY customer_id
