-- uses: earlier_harvest, clean_harvest
SELECT
    harvest_date, batch_id, gh_name,
    CASE WHEN a.bruto_kg IS NULL THEN 'added' WHEN b.bruto_kg IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    round(a.bruto_kg, 3) AS old_kg, round(b.bruto_kg, 3) AS new_kg,
    a.harvest_variant_name AS old_variant, b.harvest_variant_name AS new_variant
FROM earlier_harvest a
FULL JOIN clean_harvest b USING (harvest_date, batch_id, gh_name)
WHERE old_kg IS DISTINCT FROM new_kg OR old_variant IS DISTINCT FROM new_variant
