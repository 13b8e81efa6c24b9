-- uses: typed_batches
WITH periods AS (
    SELECT
        gh_name, vegetable_variety, batch_id,
        min(batch_start_date) AS first_day, max(batch_end_date) AS last_day
    FROM typed_batches
    WHERE batch_start_date <= batch_end_date
    GROUP BY ALL)
SELECT
    gh_name, vegetable_variety, a.batch_id AS batch_a, b.batch_id AS batch_b,
    greatest(a.first_day, b.first_day) AS overlap_start,
    least(a.last_day, b.last_day) AS overlap_end,
    (overlap_end - overlap_start + 1)::INT AS overlap_days
FROM periods a
JOIN periods b USING (gh_name, vegetable_variety)
WHERE a.batch_id < b.batch_id AND overlap_days > 0
