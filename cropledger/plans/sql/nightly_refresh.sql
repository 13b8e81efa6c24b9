-- uses: staging_row_counts, vegetable_master_load, harvest_master_load, gh_master_load
-- uses: batch_master_load, tank_grouping_load, mitra_group_load, gh_status_load
-- uses: inbound_daily_append
WITH steps (step_no, job, table_name) AS (VALUES
    (1, 'vegetable_master_load', 'vegetable_master'),
    (2, 'harvest_master_load', 'harvest_master'),
    (3, 'gh_master_load', 'gh_construction'),
    (4, 'batch_master_load', 'batch_master'),
    (5, 'tank_grouping_load', 'pic_allocation'),
    (6, 'mitra_group_load', 'mitra_group'),
    (7, 'gh_status_load', 'gh_status'),
    (8, 'inbound_daily_upsert', 'daily_inbound')),
outcomes (step_no, outcome) AS (
    SELECT 1, outcome FROM vegetable_master_load
    UNION ALL SELECT 2, outcome FROM harvest_master_load
    UNION ALL SELECT 3, outcome FROM gh_master_load
    UNION ALL SELECT 4, outcome FROM batch_master_load
    UNION ALL SELECT 5, outcome FROM tank_grouping_load
    UNION ALL SELECT 6, outcome FROM mitra_group_load
    UNION ALL SELECT 7, outcome FROM gh_status_load
    UNION ALL SELECT 8, outcome FROM inbound_daily_append)
SELECT
    step_no, job, record_count AS source_rows,
    count(*) FILTER (outcome = 'passed') AS passed_rows,
    count(*) FILTER (outcome = 'error') AS error_rows
FROM steps
JOIN staging_row_counts USING (table_name)
LEFT JOIN outcomes USING (step_no)
GROUP BY ALL
