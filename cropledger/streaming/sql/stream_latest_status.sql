-- uses: typed_stages
SELECT
    batch_id, gh_name, status, start_date,
    count(*) OVER batch AS rows_seen, max(synced_at) OVER batch AS last_synced_at
FROM typed_stages
WHERE batch_id IS NOT NULL AND gh_name IS NOT NULL
WINDOW batch AS (PARTITION BY batch_id, gh_name)
QUALIFY row_number() OVER (batch ORDER BY start_date DESC, synced_at DESC, status DESC) = 1
