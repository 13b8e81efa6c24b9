-- uses: typed_stages
SELECT
    batch_id, gh_name, vegetable_variety, start_date, count(*) AS row_count,
    count(DISTINCT (
        status, end_text, leader, pic, pic_2, reason_to_exterminate, remarks, actual_population))
        AS versions,
    min(synced_at) AS first_synced_at, max(synced_at) AS last_synced_at
FROM typed_stages
WHERE batch_id IS NOT NULL AND gh_name IS NOT NULL AND vegetable_variety IS NOT NULL
    AND start_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
