-- uses: usable_weighings, typed_batches
SELECT
    batch_id, harvest_date, (harvest_date - transplant_date)::INT AS hst, vegetable_variety,
    number_population, sum(bruto_kg) AS day_kg
FROM usable_weighings
JOIN (FROM typed_batches QUALIFY count(*) OVER (PARTITION BY batch_id) = 1) USING (batch_id)
WHERE transplant_date IS NOT NULL
GROUP BY ALL
