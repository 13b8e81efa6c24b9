-- uses: open_batch_rollup, batch_area_share, batch_age_targets, current_gh_staff
WITH crops AS (
    SELECT * REPLACE (regexp_replace(
        regexp_replace(vegetable_subcategory, '(Green|Red) Big Chili.*', 'Big Chili', 'g'),
        '(Green|Red) Rawit Chili.*', 'Rawit Chili', 'g') AS vegetable_subcategory)
    FROM open_batch_rollup)
SELECT
    crops.*,
    a.* EXCLUDE (gh_name, batch_id, original_population),
    coalesce(nullif(farmer_name, 'nan'), 'N/A') AS pic, agronomist, block_leader,
    t.* EXCLUDE (gh_name, batch_id),
    CASE WHEN contains(vegetable_subcategory, 'Big Chili') THEN variety_sqm * 7
        WHEN contains(vegetable_subcategory, 'Rawit Chili') THEN variety_sqm * 4.5
        WHEN contains(vegetable_subcategory, 'Tomato Cherry') THEN variety_sqm * 6
        ELSE 0 END AS ideal_yield_kg,
    bruto_kg / nullif(actual_population, 0) AS yield_per_plant,
    if(ideal_yield_kg = 0, 0, bruto_kg / ideal_yield_kg) AS productivity_per_ideal_yield,
    batch_start_date AS seeding_date,
    '2099-12-31' AS days_after_seeding
FROM crops
JOIN batch_area_share a USING (gh_name, batch_id)
JOIN batch_age_targets t USING (gh_name, batch_id)
LEFT JOIN current_gh_staff USING (gh_name)
