SELECT customer_status, count(*) AS customers FROM {{customer_behavior_summary}} GROUP BY ALL
