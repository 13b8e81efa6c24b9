-- uses: earlier_harvest, clean_harvest, typed_weighings
WITH second_run AS (
    SELECT * FROM clean_harvest
    SEMI JOIN (FROM typed_weighings WHERE synced_at >= TIMESTAMP '2025-01-01')
        USING (harvest_date, gh_name))
SELECT *, TIMESTAMP '2025-01-01 01:00:00' AS loading_datetime, 'kept' AS last_action
FROM earlier_harvest ANTI JOIN second_run USING (harvest_date, batch_id, gh_name)
UNION ALL
SELECT *, TIMESTAMP '2025-07-01 01:00:00', 'updated'
FROM second_run SEMI JOIN earlier_harvest USING (harvest_date, batch_id, gh_name)
UNION ALL
SELECT *, TIMESTAMP '2025-07-01 01:00:00', 'inserted'
FROM second_run ANTI JOIN earlier_harvest USING (harvest_date, batch_id, gh_name)
