WITH winners AS (
    FROM line_corrections
    WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY row_id ORDER BY corrected_at DESC, correction_id DESC
    ) = 1
)
FROM order_lines ANTI JOIN winners USING (row_id)
UNION ALL
SELECT * EXCLUDE (correction_id, corrected_at, withdrawn) FROM winners WHERE NOT withdrawn
