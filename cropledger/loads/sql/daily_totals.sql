-- uses: complete_weighings
SELECT
    harvest_date, batch_id, gh_name, min(harvest_variant_name) AS harvest_variant_name,
    sum(DISTINCT bruto_kg) AS bruto_kg
FROM complete_weighings
WHERE batch_id IS NOT NULL
GROUP BY ALL
