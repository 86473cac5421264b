-- Every data record with its 21 fields, which are null if the record is broken.
WITH judged AS (
    SELECT
        file_id,
        record_no,
        NOT regexp_full_match(
            record_text || ',', '(?:(?:"(?:[^"]|"")*"|[^",\r\n]*),){21}'
        ) AS is_broken,
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS quoted
    FROM export_records
    WHERE record_no <> 1
),
unquoted AS (
    SELECT
        * EXCLUDE (quoted),
        [
            CASE
                WHEN is_broken OR field = '' THEN NULL
                WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                ELSE field
            END
            FOR field IN quoted
        ] AS f
    FROM judged
)
SELECT
    file_id, record_no, is_broken,
    f[1] AS row_id, f[2] AS order_id, f[3] AS order_date, f[4] AS ship_date, f[5] AS ship_mode,
    f[6] AS customer_id, f[7] AS customer_name, f[8] AS segment,
    f[9] AS country, f[10] AS city, f[11] AS state, f[12] AS postal_code, f[13] AS region,
    f[14] AS product_id, f[15] AS category, f[16] AS sub_category, f[17] AS product_name,
    f[18] AS sales, f[19] AS quantity, f[20] AS discount, f[21] AS profit
FROM unquoted
