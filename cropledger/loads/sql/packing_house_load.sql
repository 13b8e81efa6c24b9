-- uses: typed_lots
SELECT * EXCLUDE (synced_at), TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM typed_lots
QUALIFY count(*) OVER (
    PARTITION BY tanggal_proses, tanggal_panen, gh_actual, bruto_kg, netto_kg) = 1
