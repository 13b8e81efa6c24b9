SELECT
    days_from_transplant, if(isnan(gh_yield), NULL, gh_yield) AS gh_yield,
    if(isnan(cumulative_yield), NULL, cumulative_yield) AS cumulative_yield,
    TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM ideal_yield
