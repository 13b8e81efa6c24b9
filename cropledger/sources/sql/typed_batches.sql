-- The batch sheet with real dates and a whole population.
SELECT
    batch_id, gh_name, vegetable_variety,
    CASE WHEN regexp_full_match(batch_start_date, '\d{4}-\d\d-\d\d')
        AND batch_start_date > '0001'
        THEN try_cast(batch_start_date AS DATE) END AS batch_start_date,
    CASE WHEN regexp_full_match(transplant_date, '\d{4}-\d\d-\d\d')
        AND transplant_date > '0001'
        THEN try_cast(transplant_date AS DATE) END AS transplant_date,
    coalesce(CASE WHEN regexp_full_match(batch_end_date, '\d{4}-\d\d-\d\d')
        AND batch_end_date > '0001'
        THEN try_cast(batch_end_date AS DATE) END, DATE '2099-12-31') AS batch_end_date,
    coalesce(try_cast(trunc(number_population) AS BIGINT), 0) AS original_population,
    if(isnan(number_population), NULL, number_population) AS number_population
FROM batch_master
