-- uses: inbound_batch_assignment, known_greenhouses, clean_skus, clean_batches
WITH kept AS (
    SELECT * EXCLUDE (vegetable_variety) FROM inbound_batch_assignment
    WHERE harvest_date IS NOT NULL AND gh_name IS NOT NULL AND bruto_kg IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY harvest_date, batch_id, gh_name, bruto_kg ORDER BY harvest_variant_name) = 1),
explained AS (
    SELECT *, nullif(concat(
        if(gh_name IN (FROM known_greenhouses), '', 'Invalid GH code; '),
        if(harvest_variant_name IN (SELECT harvest_variant_name FROM clean_skus), '',
            'Invalid harvest variant name; '),
        if(batch_id IN (SELECT batch_id FROM clean_batches), '', 'Invalid batch ID; '),
        if(batch_id IS NULL, 'Missing batch_id; ', '')), '') AS error_reason
    FROM kept)
SELECT
    if(error_reason IS NULL, 'passed', 'error') AS outcome, *,
    TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM explained
