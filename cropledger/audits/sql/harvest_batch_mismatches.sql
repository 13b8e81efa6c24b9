-- uses: clean_harvest, clean_batches
FROM (
    SELECT h.*, CASE
        WHEN count(b.batch_id) = 0 THEN 'other_greenhouse'
        WHEN bool_and(harvest_date < coalesce(batch_start_date, transplant_date, DATE '2020-01-01'))
            THEN 'before_sowing'
        WHEN bool_and(harvest_date > batch_end_date OR harvest_date > DATE '2025-07-01')
            THEN 'after_end' END AS problem
    FROM clean_harvest h
    LEFT JOIN clean_batches b ON b.batch_id = h.batch_id AND b.gh_name = h.gh_name
    GROUP BY harvest_date, h.batch_id, h.gh_name, harvest_variant_name, bruto_kg)
WHERE problem IS NOT NULL
