WITH buckets AS (
    SELECT
        revenue_bucket,
        count(*) AS customers,
        coalesce(sum(total_revenue), 0)::DECIMAL(38, 2) AS revenue,
        sum(revenue) OVER (ORDER BY revenue_bucket) AS so_far,
        sum(revenue) OVER () AS overall
    FROM {{revenue_buckets}}
    GROUP BY revenue_bucket
)
SELECT
    revenue_bucket, customers, revenue,
    {{100 * revenue over overall to 2 places}}::DECIMAL(18, 2) AS revenue_pct,
    {{100 * so_far over overall to 2 places}}::DECIMAL(18, 2) AS cumulative_pct
FROM buckets
