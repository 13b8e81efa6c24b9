-- uses: inbound_daily_errors
WITH faults (column_name, key_value, in_sheet, error_reason, kg) AS (
    SELECT
        'gh_name', gh_name, gh_name IN (SELECT gh_code FROM gh_construction), error_reason, bruto_kg
    FROM inbound_daily_errors WHERE error_reason LIKE '%GH code%'
    UNION ALL
    SELECT
        'harvest_variant_name', harvest_variant_name,
        harvest_variant_name IN (SELECT sku_variant_name FROM harvest_master),
        error_reason, bruto_kg
    FROM inbound_daily_errors WHERE error_reason LIKE '%variant name%'
    UNION ALL
    SELECT
        'batch_id', batch_number, batch_number IN (SELECT batch_id FROM batch_master),
        error_reason, bruto_kg
    FROM inbound_daily_errors WHERE error_reason LIKE '%batch ID%')
SELECT
    column_name, key_value, count(*) AS totals,
    count(*) FILTER (error_reason NOT LIKE '%;%;%') AS sole_fault_totals, sum(kg) AS bruto_kg,
    if(bool_or(in_sheet), 'rejected_master_row', 'not_in_sheet') AS cause
FROM faults
GROUP BY column_name, key_value
