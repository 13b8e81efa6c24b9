SELECT
    if(vegetable_variant IS NULL OR vegetable_category IS NULL, 'error', 'passed') AS outcome,
    *,
    if(outcome = 'error', 'Missing Required Fields', NULL) AS error_type,
    if(outcome = 'error', 'One or more required fields are missing.', NULL) AS error_description,
    if(outcome = 'error', 1, NULL) AS flagging,
    if(outcome = 'error', (vegetable_variant IS NULL)::INT, NULL) AS vegetable_variant_na,
    TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM vegetable_master
