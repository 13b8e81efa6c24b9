-- The passed totals of the weighings that had arrived by the end of 2024.
-- uses: complete_weighings, known_greenhouses, clean_skus, clean_batches
SELECT * FROM (
    SELECT
        harvest_date, batch_id, gh_name, min(harvest_variant_name) AS harvest_variant_name,
        sum(DISTINCT bruto_kg) AS bruto_kg
    FROM complete_weighings
    WHERE synced_at < TIMESTAMP '2025-01-01'
    GROUP BY ALL)
WHERE gh_name IN (FROM known_greenhouses)
    AND harvest_variant_name IN (SELECT harvest_variant_name FROM clean_skus)
    AND batch_id IN (SELECT batch_id FROM clean_batches)
