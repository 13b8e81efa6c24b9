-- The status log with real dates, and NaN as null.
SELECT
    batch_id, gh_name, vegetable_variety,
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d')
        AND start_date > '0001'
        THEN try_cast(start_date AS DATE) END AS start_date,
    status,
    coalesce(CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d')
        AND end_date > '0001'
        THEN try_cast(end_date AS DATE) END, DATE '2099-12-31') AS end_date,
    leader, pic, pic_2, reason_to_exterminate, remarks,
    if(isnan(actual_population), NULL, actual_population) AS actual_population,
    gh_status.end_date AS end_text, synced_at
FROM gh_status
