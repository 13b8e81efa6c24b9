-- uses: typed_weighings, typed_stages
WITH days (table_name, synced_at, own_day) AS (
    SELECT 'daily_inbound', synced_at, harvest_date FROM typed_weighings
    UNION ALL SELECT 'packing_house', synced_at, tanggal_proses FROM packing_house
    UNION ALL SELECT 'cogs_transaction', synced_at, usage_date FROM cogs_transaction
    UNION ALL SELECT 'gh_status', synced_at, start_date FROM typed_stages),
bands AS (
    SELECT
        table_name, date_trunc('month', synced_at)::DATE AS sync_month,
        CASE WHEN days IS NULL THEN 'undated' WHEN days < 0 THEN 'early'
            WHEN days = 0 THEN 'same_day' WHEN days <= 7 THEN 'week'
            WHEN days <= 31 THEN 'month' ELSE 'later' END AS lag_band,
        count(*) AS row_count, max(days)::INT AS max_lag_days
    FROM (SELECT *, synced_at::DATE - own_day AS days FROM days)
    GROUP BY ALL)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY table_name, sync_month) AS row_share
FROM bands
