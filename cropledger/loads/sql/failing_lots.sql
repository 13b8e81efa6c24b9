-- uses: typed_lots, clean_skus, known_greenhouses
WITH counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY tanggal_proses, tanggal_panen, gh_actual, bruto_kg, netto_kg) AS key_count
    FROM typed_lots)
SELECT *, 'missing' AS failed_rule FROM counted
WHERE tanggal_proses IS NULL OR tanggal_panen IS NULL OR gh_actual IS NULL OR bruto_kg IS NULL
UNION ALL
SELECT *, 'repeated' FROM counted WHERE key_count > 1
UNION ALL
SELECT *, 'unknown_product' FROM counted ANTI JOIN clean_skus ON harvest_name = harvest_name_final
UNION ALL
SELECT *, 'unknown_greenhouse' FROM counted ANTI JOIN known_greenhouses ON gh_code = gh_actual
