WITH traits AS (
    SELECT DISTINCT
        customer_id,
        unnest(['category', 'ship_mode', 'region']) AS attribute_name,
        unnest([category, ship_mode, region]) AS attribute_value
    FROM order_lines JOIN {{fact_customer_orders}} USING (customer_id, order_id)
    WHERE is_first_order
)
SELECT
    attribute_name,
    attribute_value,
    count(*) AS customers,
    count(*) FILTER (total_orders > 1) AS repeat_customers,
    count(*) FILTER (customer_status = 'Churned') AS churned_customers,
    {{sum(total_revenue) over count(total_revenue) to 2 places}}::DECIMAL(30, 2) AS avg_ltv
FROM traits JOIN {{customer_figures}} USING (customer_id)
GROUP BY attribute_name, attribute_value
