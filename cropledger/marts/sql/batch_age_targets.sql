-- uses: open_batch_rollup, ideal_yield_load
SELECT
    gh_name, batch_id, hst, 360 - hst AS remaining_days,
    coalesce(i.days_from_transplant, 0) AS days_from_transplant,
    cumulative_yield AS hst_ideal_yield_per_polybag_kg,
    cumulative_yield * actual_population AS hst_ideal_yield_kg,
    bruto_kg / nullif(hst_ideal_yield_kg, 0) AS productivity_per_hst_ideal_yield
FROM (SELECT *, (DATE '2025-07-01' - transplant_date)::INT AS hst FROM open_batch_rollup)
LEFT JOIN ideal_yield_load i ON i.days_from_transplant = hst
