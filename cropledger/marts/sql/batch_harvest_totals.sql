-- uses: clean_batches, clean_skus, clean_harvest
SELECT
    b.batch_id, b.gh_name, s.vegetable_variety, v.vegetable_subcategory, b.batch_start_date,
    b.transplant_date, b.batch_end_date, b.original_population, sum(h.bruto_kg) AS bruto_kg
FROM clean_batches b
LEFT JOIN clean_skus s ON s.vegetable_variety = b.vegetable_variety
LEFT JOIN (FROM vegetable_master WHERE vegetable_category IS NOT NULL) v
    ON v.vegetable_variant = s.vegetable_variety
LEFT JOIN clean_harvest h ON h.gh_name = b.gh_name
    AND h.harvest_variant_name = s.harvest_variant_name
    AND h.harvest_date BETWEEN b.transplant_date AND b.batch_end_date
GROUP BY ALL
