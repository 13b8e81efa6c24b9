-- uses: complete_weighings, checked_totals
WITH once AS (SELECT DISTINCT harvest_date, batch_id, gh_name, bruto_kg FROM complete_weighings)
SELECT
    (SELECT count(*) FROM daily_inbound) AS source_rows,
    (SELECT count(*) FROM complete_weighings) AS complete_rows,
    (SELECT count(*) FROM once) AS deduplicated_rows,
    (SELECT count(*) FROM once WHERE batch_id IS NULL) AS null_batch_rows,
    count(*) AS total_rows,
    count(*) FILTER (error_reason LIKE '%GH code%') AS invalid_gh,
    count(*) FILTER (error_reason LIKE '%variant name%') AS invalid_variant,
    count(*) FILTER (error_reason LIKE '%batch ID%') AS invalid_batch,
    count(*) - count(error_reason) AS passed_rows,
    count(error_reason) AS error_rows
FROM checked_totals
