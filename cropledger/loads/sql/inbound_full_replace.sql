-- uses: checked_totals
SELECT
    if(error_reason IS NULL, 'passed', 'error') AS outcome,
    * REPLACE (error_reason
        || if(round(bruto_kg, 6) < 0, 'Negative bruto_kg; ', '')
        || if(harvest_date < DATE '2020-01-01', 'Invalid date; ', '') AS error_reason),
    TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM checked_totals
