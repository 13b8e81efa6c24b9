-- uses: open_batch_rollup, gh_master_load
SELECT
    gh_name, batch_id, original_population, gh_long_name, phase_breakdown, area_sqm, no_of_gables,
    tandon_netsuite, tank_assign, no_of_polybags AS gh_population,
    area_sqm * original_population / nullif(sum(original_population) OVER (PARTITION BY gh_name), 0)
        AS variety_sqm,
    original_population / nullif(no_of_polybags, 0) * area_sqm AS actual_area_sqm,
    original_population / nullif(no_of_polybags, 0) * no_of_gables AS actual_gable
FROM open_batch_rollup
LEFT JOIN (FROM gh_master_load WHERE outcome = 'passed') ON gh_code = gh_name
