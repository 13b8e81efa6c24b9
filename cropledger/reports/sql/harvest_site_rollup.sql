-- uses: usable_weighings, known_greenhouses
SELECT
    CASE grouping(month_start, site, phase)
        WHEN 0 THEN 'phase' WHEN 1 THEN 'site' WHEN 3 THEN 'month' ELSE 'all' END AS rollup_level,
    month_start, site, phase,
    count(*) AS weighings, count(DISTINCT gh_name) AS greenhouses, sum(bruto_kg) AS bruto_kg
FROM (SELECT *, date_trunc('month', harvest_date)::DATE AS month_start FROM usable_weighings)
LEFT JOIN (FROM gh_construction SEMI JOIN known_greenhouses USING (gh_code)) ON gh_code = gh_name
GROUP BY ROLLUP (month_start, site, phase)
HAVING count(*) > 0
