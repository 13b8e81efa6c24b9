-- uses: typed_lots
WITH last_sortings AS (
    FROM typed_lots
    WHERE tanggal_proses IS NOT NULL AND tanggal_panen IS NOT NULL AND gh_actual IS NOT NULL
        AND harvest_name_final IS NOT NULL AND bruto_kg > 0 AND isfinite(bruto_kg)
    QUALIFY row_number() OVER (
        PARTITION BY tanggal_proses, tanggal_panen, gh_actual, harvest_name_final, bruto_kg
        ORDER BY synced_at DESC, netto_kg DESC, waste_tangkai DESC, waste_buah_busuk DESC) = 1)
SELECT
    harvest_name_final, date_trunc('month', tanggal_proses)::DATE AS month_start,
    count(*) AS lots, sum(s.bruto_kg) AS bruto_kg, sum(s.netto_kg) AS netto_kg,
    sum(coalesce(waste_tangkai, 0)) / sum(s.bruto_kg) AS stalk_share,
    sum(coalesce(waste_buah_busuk, 0)) / sum(s.bruto_kg) AS rot_share,
    avg(tanggal_proses - tanggal_panen) AS mean_wait_days
FROM last_sortings s
WHERE s.netto_kg IS NOT NULL
GROUP BY ALL
