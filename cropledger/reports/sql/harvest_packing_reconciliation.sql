-- uses: usable_weighings
WITH field AS (
    SELECT gh_name, harvest_date, sum(bruto_kg) AS field_kg FROM usable_weighings GROUP BY ALL),
packed AS (
    SELECT gh_actual AS gh_name, tanggal_panen AS harvest_date, sum(bruto_kg) AS packed_kg
    FROM (
        SELECT DISTINCT tanggal_proses, tanggal_panen, gh_actual, harvest_name_final, bruto_kg
        FROM packing_house)
    WHERE tanggal_panen IS NOT NULL AND gh_actual IS NOT NULL
        AND bruto_kg > 0 AND isfinite(bruto_kg)
    GROUP BY ALL)
SELECT
    *, packed_kg / field_kg AS packed_share,
    CASE WHEN packed_kg IS NULL THEN 'field_only' WHEN field_kg IS NULL THEN 'packing_only'
        WHEN round(packed_share, 6) BETWEEN 0.95 AND 1.05 THEN 'matched'
        ELSE 'differs' END AS verdict
FROM field FULL JOIN packed USING (gh_name, harvest_date)
