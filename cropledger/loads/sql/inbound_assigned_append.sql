-- uses: inbound_batch_assignment
SELECT *, TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM inbound_batch_assignment
WHERE harvest_date IS NOT NULL AND batch_id IS NOT NULL AND gh_name IS NOT NULL
    AND bruto_kg IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY harvest_date, batch_id, gh_name, bruto_kg) = 1
