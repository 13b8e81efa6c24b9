-- uses: checked_totals
SELECT
    if(error_reason IS NULL, 'passed', 'error') AS outcome, * EXCLUDE (error_reason),
    TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM checked_totals
