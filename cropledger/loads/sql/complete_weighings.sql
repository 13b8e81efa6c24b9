-- uses: typed_weighings
SELECT * FROM typed_weighings
WHERE harvest_date IS NOT NULL AND gh_name IS NOT NULL AND harvest_variant_name IS NOT NULL
    AND bruto_kg IS NOT NULL
