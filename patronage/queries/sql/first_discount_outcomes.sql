SELECT
    CASE WHEN order_revenue > 0 AND discount_amount IS NOT NULL THEN
        greatest(0, least(100,
            (discount_amount * 100000)::HUGEINT // (order_revenue * 10000)::HUGEINT * 10
        ))::INTEGER
    END AS discount_band,
    count(*) AS customers,
    count(*) FILTER (total_orders > 1) AS repeat_customers,
    count(*) FILTER (customer_status = 'Churned') AS churned_customers,
    {{sum(total_revenue) over count(total_revenue) to 2 places}}::DECIMAL(30, 2) AS avg_ltv
FROM {{fact_customer_orders}} JOIN {{customer_figures}} USING (customer_id)
WHERE is_first_order
GROUP BY discount_band
