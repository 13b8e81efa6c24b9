WITH typed AS (
    SELECT
        id_farmer, farmer_name, assign_group,
        CASE WHEN regexp_full_match(transplant_date, '\d{4}-\d\d-\d\d')
            AND transplant_date > '0001'
            THEN try_cast(transplant_date AS DATE) END AS transplant_date,
        CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d')
            AND end_date > '0001'
            THEN try_cast(end_date AS DATE) END AS end_date
    FROM mitra_group)
SELECT
    'error' AS outcome, *, (id_farmer IS NULL)::INT AS farmer_id_na,
    (farmer_name IS NULL)::INT AS farmer_name_na, (assign_group IS NULL)::INT AS assign_group_na,
    (count(*) OVER (PARTITION BY farmer_name, assign_group) > 1)::INT AS duplicate_flag,
    TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM typed
WHERE id_farmer IS NULL OR farmer_name IS NULL OR assign_group IS NULL
UNION ALL
SELECT 'passed', *, NULL, NULL, NULL, NULL, TIMESTAMP '2025-07-01 01:00:00'
FROM typed
QUALIFY count(*) OVER (PARTITION BY id_farmer, farmer_name, assign_group) = 1
