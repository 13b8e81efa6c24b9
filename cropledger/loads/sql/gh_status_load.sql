-- uses: cleaned_stages, clean_batches
WITH counted AS (
    SELECT * EXCLUDE (synced_at), count(*) FILTER (
        batch_id IS NOT NULL AND gh_name IS NOT NULL AND vegetable_variety IS NOT NULL
        AND start_date IS NOT NULL AND status IS NOT NULL) OVER (
        PARTITION BY batch_id, gh_name, vegetable_variety, start_date, status, actual_population)
        AS copies
    FROM cleaned_stages),
flagged AS (
    SELECT
        * EXCLUDE (copies),
        CASE WHEN copies > 1 THEN 'Duplicate'
            WHEN batch_id IN (SELECT batch_id FROM clean_batches) THEN NULL
            ELSE 'Not Passed FK Check' END AS error_flag,
        if(copies > 1, copies, NULL) AS pk_count,
        '2025-07-01 01:00:00' AS loading_datetime
    FROM counted)
SELECT 'passed' AS outcome, * FROM flagged WHERE error_flag IS NULL
UNION ALL
SELECT DISTINCT 'error', * FROM flagged WHERE error_flag IS NOT NULL
