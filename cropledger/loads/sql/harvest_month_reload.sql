-- uses: clean_harvest, typed_weighings
SELECT *, if(
    month_start IN (
        SELECT date_trunc('month', harvest_date)::DATE FROM typed_weighings
        WHERE synced_at >= TIMESTAMP '2025-01-01'),
    TIMESTAMP '2025-07-01 01:00:00', TIMESTAMP '2025-01-01 01:00:00') AS loading_datetime
FROM (
    SELECT
        date_trunc('month', harvest_date)::DATE AS month_start, count(*) AS row_count,
        sum(bruto_kg) AS bruto_kg
    FROM clean_harvest
    GROUP BY ALL)
