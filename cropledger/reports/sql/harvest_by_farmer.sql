-- uses: usable_weighings
SELECT
    farmer_name, date_trunc('month', harvest_date)::DATE AS month_start,
    count(*) AS weighings, count(DISTINCT gh_name) AS greenhouses, sum(bruto_kg) AS bruto_kg
FROM (
    SELECT *, (
        SELECT first(pic_1 ORDER BY hand_over_date DESC, pic_1)
        FROM pic_allocation p
        WHERE p.gh_name = w.gh_name AND pic_1 <> 'nan' AND hand_over_date <= harvest_date
            AND (end_date_helper IS NULL OR end_date_helper >= harvest_date)) AS farmer_name
    FROM usable_weighings w)
GROUP BY ALL
