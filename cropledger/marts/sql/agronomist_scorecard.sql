-- uses: allocation_mart
SELECT
    agronomist, vegetable_subcategory, count(*) AS batches, count(DISTINCT gh_name) AS greenhouses,
    sum(actual_population)::BIGINT AS plants, sum(m.bruto_kg) AS bruto_kg,
    count(*) FILTER (ideal_yield_kg > 0) AS rated_batches,
    sum(m.bruto_kg) FILTER (ideal_yield_kg > 0) / sum(ideal_yield_kg) FILTER (ideal_yield_kg > 0)
        AS productivity
FROM (SELECT DISTINCT ON (agronomist, gh_name, batch_id) * FROM allocation_mart) m
GROUP BY agronomist, vegetable_subcategory
