WITH days AS (
    FROM {{dated_customer_lines}}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, order_date
        ORDER BY row_id DESC NULLS LAST, customer_name DESC NULLS LAST, segment DESC NULLS LAST
    ) = 1
),
changes AS (
    FROM days
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date)
    QUALIFY row_number() OVER history = 1
        OR customer_name IS DISTINCT FROM lag(customer_name) OVER history
        OR segment IS DISTINCT FROM lag(segment) OVER history
)
SELECT
    customer_id,
    (row_number() OVER history)::INTEGER AS version_no,
    customer_name,
    segment,
    order_date AS valid_from,
    lead(order_date) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date)
