WITH memberships AS (
    SELECT grouping(segment) = 1 AS all_segments, *
    FROM {{segment_members}}
    GROUP BY customer_id, total_revenue, CUBE (segment, value_segment, customer_status)
)
SELECT
    all_segments, segment, value_segment, customer_status,
    count(*) AS customers,
    coalesce(sum(total_revenue), 0)::DECIMAL(38, 2) AS revenue,
    {{revenue over customers to 2 places}}::DECIMAL(30, 2) AS avg_ltv
FROM memberships
GROUP BY all_segments, segment, value_segment, customer_status
