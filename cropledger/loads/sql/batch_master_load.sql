-- uses: typed_batches, known_greenhouses
SELECT
    if(unknown IS NULL, 'passed', 'error') AS outcome,
    * EXCLUDE (number_population, unknown),
    'Foreign Key Check Failed: ' || unknown AS error_type,
    'Its master lacks this ' || unknown || '.' AS error_description,
    if(unknown IS NULL, NULL, 1) AS flagging,
    TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM known_greenhouses WHERE gh_code = gh_name) THEN 'gh_name'
        WHEN NOT EXISTS (
            FROM vegetable_master
            WHERE vegetable_variant = vegetable_variety AND vegetable_category IS NOT NULL)
        THEN 'vegetable_variety' END AS unknown
    FROM typed_batches)
