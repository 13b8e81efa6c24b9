WITH cells (table_name, column_name, key_value) AS (
    SELECT 'daily_inbound', 'batch_number', batch_number FROM daily_inbound
    UNION ALL SELECT 'daily_inbound', 'gh_name', gh_name FROM daily_inbound
    UNION ALL SELECT 'daily_inbound', 'sku_name', sku_name FROM daily_inbound
    UNION ALL SELECT 'packing_house', 'gh_actual', gh_actual FROM packing_house
    UNION ALL SELECT 'packing_house', 'harvest_name_final', harvest_name_final FROM packing_house
    UNION ALL SELECT 'gh_status', 'batch_id', batch_id FROM gh_status
    UNION ALL SELECT 'gh_status', 'gh_name', gh_name FROM gh_status
    UNION ALL SELECT 'batch_master', 'batch_id', batch_id FROM batch_master
    UNION ALL SELECT 'batch_master', 'gh_name', gh_name FROM batch_master
    UNION ALL SELECT 'gh_construction', 'gh_code', gh_code FROM gh_construction)
SELECT
    *, key_value LIKE ' %' AS leading_space, key_value LIKE '% ' AS trailing_space,
    regexp_matches(key_value, '[\t-\r\x85\pZ]{2}') AS double_space, count(*) AS row_count
FROM cells
WHERE leading_space OR trailing_space OR double_space
GROUP BY ALL
