WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY segment ORDER BY total_revenue DESC, customer_id) AS place,
        sum(total_revenue) OVER (PARTITION BY segment) AS of_segment
    FROM {{segment_members}}
    WHERE total_revenue IS NOT NULL
)
SELECT
    segment, place::INTEGER AS segment_rank, customer_id, total_revenue, customer_status,
    {{100 * total_revenue over of_segment to 2 places}}::DECIMAL(18, 2) AS revenue_pct
FROM ranked
WHERE place <= 10
