-- uses: gh_status_load, batch_harvest_totals
WITH pairs AS (
    SELECT s.*, t.* EXCLUDE (batch_id, gh_name, vegetable_variety)
    FROM gh_status_load s
    LEFT JOIN batch_harvest_totals t ON t.batch_id = s.batch_id AND t.gh_name = s.gh_name
        AND t.vegetable_variety IS NOT DISTINCT FROM s.vegetable_variety
    WHERE s.outcome = 'passed' AND s.end_date = DATE '2099-12-31' AND s.gh_name IS NOT NULL)
SELECT
    gh_name, batch_id,
    first(status ORDER BY status IS NULL, start_date DESC, status DESC) AS status,
    max(start_date) AS start_date,
    max(end_date) AS end_date,
    first(actual_population ORDER BY
        actual_population IS NULL, start_date DESC, actual_population DESC) AS actual_population,
    first(vegetable_variety ORDER BY
        vegetable_variety IS NULL, start_date DESC, vegetable_variety DESC) AS vegetable_variety,
    first(vegetable_subcategory ORDER BY
        vegetable_subcategory IS NULL, start_date DESC, vegetable_subcategory DESC)
        AS vegetable_subcategory,
    first(batch_start_date ORDER BY
        batch_start_date IS NULL, start_date DESC, batch_start_date DESC) AS batch_start_date,
    first(transplant_date ORDER BY
        transplant_date IS NULL, start_date DESC, transplant_date DESC) AS transplant_date,
    first(batch_end_date ORDER BY
        batch_end_date IS NULL, start_date DESC, batch_end_date DESC) AS batch_end_date,
    first(original_population ORDER BY
        original_population IS NULL, start_date DESC, original_population DESC)
        AS original_population,
    coalesce(sum(bruto_kg), 0) AS bruto_kg
FROM pairs
GROUP BY gh_name, batch_id
