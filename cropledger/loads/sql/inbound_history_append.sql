-- uses: complete_weighings, known_greenhouses, clean_skus, clean_batches
WITH unrepeated AS (
    SELECT * FROM complete_weighings
    WHERE batch_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY harvest_date, batch_id, gh_name, bruto_kg) = 1),
totals AS (
    SELECT
        harvest_date, batch_id, gh_name, min(harvest_variant_name) AS harvest_variant_name,
        sum(bruto_kg) AS bruto_kg
    FROM unrepeated
    GROUP BY ALL)
SELECT
    if(gh_name IN (FROM known_greenhouses)
        AND harvest_variant_name IN (SELECT harvest_variant_name FROM clean_skus)
        AND batch_id IN (SELECT batch_id FROM clean_batches), 'passed', 'error') AS outcome,
    *, TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM totals
