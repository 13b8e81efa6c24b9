-- uses: clean_harvest, inbound_assigned_upsert
WITH typed AS (
    SELECT harvest_date, batch_id, gh_name, round(bruto_kg, 3) AS typed_kg FROM clean_harvest),
assigned AS (
    SELECT harvest_date, batch_id, gh_name, round(sum(bruto_kg), 3) AS assigned_kg
    FROM inbound_assigned_upsert
    WHERE outcome = 'passed'
    GROUP BY ALL)
SELECT *, CASE WHEN assigned_kg IS NULL THEN 'typed_only' WHEN typed_kg IS NULL THEN 'assigned_only'
    ELSE 'weight_differs' END AS verdict
FROM typed
FULL JOIN assigned USING (harvest_date, batch_id, gh_name)
WHERE typed_kg IS DISTINCT FROM assigned_kg
