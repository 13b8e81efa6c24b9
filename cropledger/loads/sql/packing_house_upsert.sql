-- uses: typed_lots
WITH accepted AS (
    SELECT *, synced_at < TIMESTAMP '2025-01-01' AS early
    FROM typed_lots
    QUALIFY count(*) OVER (
        PARTITION BY early, tanggal_proses, tanggal_panen, gh_actual, bruto_kg, netto_kg) = 1),
a AS (SELECT * EXCLUDE (early, synced_at) FROM accepted WHERE early),
b AS (SELECT * EXCLUDE (early) FROM accepted WHERE NOT early),
latest AS (
    FROM b QUALIFY row_number() OVER (
        PARTITION BY tanggal_proses, tanggal_panen, gh_actual, bruto_kg, harvest_name_final
        ORDER BY synced_at DESC, netto_kg DESC NULLS LAST) = 1)
SELECT *, TIMESTAMP '2025-01-01 01:00:00' AS loading_datetime, 'kept' AS last_action FROM a
ANTI JOIN b USING (tanggal_proses, tanggal_panen, gh_actual, bruto_kg, harvest_name_final)
UNION ALL
SELECT
    a.* EXCLUDE (netto_kg, waste_tangkai, waste_buah_busuk),
    latest.netto_kg, latest.waste_tangkai, latest.waste_buah_busuk,
    TIMESTAMP '2025-07-01 01:00:00', 'updated'
FROM a JOIN latest USING (tanggal_proses, tanggal_panen, gh_actual, bruto_kg, harvest_name_final)
UNION ALL
SELECT * EXCLUDE (synced_at), TIMESTAMP '2025-07-01 01:00:00', 'inserted' FROM b
ANTI JOIN a USING (tanggal_proses, tanggal_panen, gh_actual, bruto_kg, harvest_name_final)
