WITH winners AS (
    FROM (
        SELECT 0 AS precedence, * FROM line_corrections
        UNION ALL
        SELECT 1, * EXCLUDE (received_at) FROM feed_corrections
    )
    WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY corrected_at DESC, precedence DESC, correction_id DESC
    ) = 1
)
FROM {{lines_with_feed}} ANTI JOIN winners USING (row_id)
UNION ALL
SELECT * EXCLUDE (precedence, correction_id, corrected_at, withdrawn)
FROM winners
WHERE NOT withdrawn
