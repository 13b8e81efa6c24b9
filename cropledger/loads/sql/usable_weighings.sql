-- uses: typed_weighings
SELECT DISTINCT harvest_date, batch_id, gh_name, bruto_kg
FROM typed_weighings
WHERE harvest_date IS NOT NULL AND gh_name IS NOT NULL AND bruto_kg > 0 AND isfinite(bruto_kg)
