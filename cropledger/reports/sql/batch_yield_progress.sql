-- uses: picking_days, ideal_yield_load
SELECT *, cumulative_kg / nullif(ideal_kg, 0) AS attainment
FROM (
    SELECT
        batch_id, harvest_date, hst, day_kg,
        sum(day_kg) OVER (PARTITION BY batch_id ORDER BY harvest_date) AS cumulative_kg,
        number_population * (
            SELECT max(cumulative_yield) FROM ideal_yield_load WHERE days_from_transplant = hst)
            AS ideal_kg
    FROM picking_days)
