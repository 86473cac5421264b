WITH tiers AS (
    SELECT
        value_segment,
        count(*) AS gap_count,
        list(days_since_last_order ORDER BY days_since_last_order) AS gaps
    FROM {{fact_customer_orders}} JOIN {{customer_figures}} USING (customer_id)
    WHERE days_since_last_order IS NOT NULL
    GROUP BY value_segment
)
SELECT
    value_segment,
    gap_count,
    gaps[(25 * gap_count + 99) // 100] AS p25,
    gaps[(50 * gap_count + 99) // 100] AS p50,
    gaps[(75 * gap_count + 99) // 100] AS p75,
    gaps[(90 * gap_count + 99) // 100] AS p90,
    gaps[(99 * gap_count + 99) // 100] AS p99,
    gaps[-1] AS max_gap
FROM tiers
