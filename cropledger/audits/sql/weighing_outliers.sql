-- uses: usable_weighings
WITH centred AS (
    SELECT *, median(bruto_kg) OVER (PARTITION BY gh_name, batch_id) AS median_kg
    FROM usable_weighings
    QUALIFY count(batch_id) OVER (PARTITION BY gh_name, batch_id) >= 10),
spread AS (
    SELECT *, median(abs(bruto_kg - median_kg)) OVER (PARTITION BY gh_name, batch_id) AS mad_kg
    FROM centred)
SELECT
    * RENAME (batch_id AS batch_number),
    (bruto_kg - median_kg) / (1.4826 * nullif(mad_kg, 0)) AS robust_score
FROM spread
WHERE abs(robust_score) > 6
