-- uses: typed_weighings
WITH totals AS (
    SELECT
        gh_name, date_trunc('month', harvest_date)::DATE AS month_start, harvester_name,
        count(*) AS weighings, round(sum(bruto_kg), 3) AS bruto_kg
    FROM (
        SELECT DISTINCT harvest_date, batch_id, gh_name, harvester_name, bruto_kg
        FROM typed_weighings
        WHERE harvest_date IS NOT NULL AND gh_name IS NOT NULL AND harvester_name IS NOT NULL
            AND bruto_kg > 0 AND isfinite(bruto_kg))
    GROUP BY ALL)
SELECT
    gh_name, month_start,
    row_number() OVER (
        PARTITION BY gh_name, month_start ORDER BY bruto_kg DESC, harvester_name)::INT AS place,
    harvester_name, weighings, bruto_kg
FROM totals
QUALIFY place <= 3
