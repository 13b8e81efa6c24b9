-- uses: typed_stages
SELECT
    batch_id, gh_name, status, start_date, end_date, actual_population,
    end_date = DATE '2099-12-31' AS is_open
FROM typed_stages
WHERE batch_id IS NOT NULL AND gh_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_id, gh_name ORDER BY
    start_date DESC, synced_at DESC, status DESC, end_date DESC, actual_population DESC) = 1
