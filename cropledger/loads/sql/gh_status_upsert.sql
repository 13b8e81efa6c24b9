-- uses: cleaned_stages, clean_batches
WITH accepted AS (
    SELECT * EXCLUDE (synced_at), synced_at < TIMESTAMP '2025-01-01' AS early
    FROM cleaned_stages
    WHERE batch_id IN (SELECT batch_id FROM clean_batches)
    QUALIFY gh_name IS NULL OR vegetable_variety IS NULL OR start_date IS NULL
        OR count(*) OVER (
            PARTITION BY early, batch_id, gh_name, vegetable_variety, start_date) = 1),
a AS (SELECT * EXCLUDE (early) FROM accepted WHERE early),
b AS (SELECT * EXCLUDE (early) FROM accepted WHERE NOT early),
changed AS (
    SELECT b.* FROM b JOIN a USING (batch_id, gh_name, vegetable_variety, start_date)
    WHERE a.status <> b.status OR a.leader <> b.leader OR a.pic <> b.pic OR a.pic_2 <> b.pic_2
        OR a.actual_population <> b.actual_population OR a.end_date <> b.end_date
        OR a.reason_to_exterminate <> b.reason_to_exterminate OR a.remarks <> b.remarks)
SELECT *, '2025-01-01 01:00:00' AS loading_datetime, 'kept' AS last_action
FROM a ANTI JOIN changed USING (batch_id, gh_name, vegetable_variety, start_date)
UNION ALL
SELECT *, '2025-07-01 01:00:00', 'updated' FROM changed
UNION ALL
SELECT *, '2025-07-01 01:00:00', 'inserted'
FROM b ANTI JOIN a USING (batch_id, gh_name, vegetable_variety, start_date)
