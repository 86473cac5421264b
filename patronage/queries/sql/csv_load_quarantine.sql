WITH records AS (
    SELECT *, NOT is_broken AND reject_reason IS NULL AS is_loaded FROM {{typed_records}}
)
SELECT
    file_id,
    count(record_no) AS data_records,
    count(*) FILTER (is_loaded) AS loaded_records,
    count(*) FILTER (is_broken) AS broken_records,
    count(reject_reason) AS malformed_records,
    coalesce(sum(sales) FILTER (is_loaded), 0)::DECIMAL(20, 2) AS loaded_sales,
    min(record_no) FILTER (NOT is_loaded) AS first_bad_record
FROM (SELECT DISTINCT file_id FROM export_records) LEFT JOIN records USING (file_id)
GROUP BY file_id
