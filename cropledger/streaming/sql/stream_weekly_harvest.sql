-- uses: typed_weighings
SELECT
    gh_name, week_start,
    count(*) FILTER (NOT late) AS on_time_rows, round(sum(if(late, 0, bruto_kg)), 3) AS on_time_kg,
    count(*) FILTER (late) AS late_rows, round(sum(if(late, bruto_kg, 0)), 3) AS late_kg
FROM (
    SELECT
        *, date_trunc('week', harvest_date)::DATE AS week_start,
        synced_at >= week_start + INTERVAL 14 DAY AS late
    FROM typed_weighings
    WHERE harvest_date IS NOT NULL AND gh_name IS NOT NULL AND isfinite(bruto_kg))
GROUP BY ALL
