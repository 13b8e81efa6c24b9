-- uses: typed_stages
WITH edits AS (
    SELECT *, (status, leader, remarks, actual_population) AS tracked
    FROM typed_stages
    WHERE batch_id IS NOT NULL AND gh_name IS NOT NULL AND vegetable_variety IS NOT NULL
        AND start_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, gh_name, vegetable_variety, start_date, synced_at
        ORDER BY status DESC, leader DESC, remarks DESC, actual_population DESC) = 1),
changes AS (
    FROM edits
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (
        PARTITION BY batch_id, gh_name, vegetable_variety, start_date ORDER BY synced_at))
SELECT
    batch_id, gh_name, vegetable_variety, start_date, (row_number() OVER w)::INT AS version_no,
    status, leader, remarks, actual_population,
    synced_at AS valid_from, lead(synced_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY batch_id, gh_name, vegetable_variety, start_date ORDER BY synced_at)
