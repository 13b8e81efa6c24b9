-- uses: typed_weighings, clean_skus, clean_batches
SELECT
    w.harvest_date, b.batch_id, w.gh_name, w.harvest_variant_name,
    round(sum(DISTINCT w.bruto_kg), 3) AS bruto_kg, min(s.vegetable_variety) AS vegetable_variety
FROM typed_weighings w
LEFT JOIN clean_skus s ON s.harvest_variant_name = w.harvest_variant_name
LEFT JOIN clean_batches b ON b.gh_name = w.gh_name AND b.vegetable_variety = s.vegetable_variety
    AND w.harvest_date BETWEEN b.batch_start_date AND b.batch_end_date
WHERE w.harvest_variant_name IS NOT NULL
GROUP BY ALL
