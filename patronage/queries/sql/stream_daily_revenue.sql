SELECT
    order_date,
    segment,
    count(*) AS line_count,
    coalesce(sum(sales), 0)::DECIMAL(20, 2) AS revenue,
    coalesce(sum(profit), 0)::DECIMAL(20, 2) AS profit,
    count(*) FILTER (days_late > 0) AS late_lines,
    coalesce(sum(sales) FILTER (days_late > 0), 0)::DECIMAL(20, 2) AS late_revenue
FROM {{stream_line_dedup}}
WHERE order_date IS NOT NULL
GROUP BY order_date, segment
