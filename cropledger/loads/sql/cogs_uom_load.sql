WITH units AS (SELECT * REPLACE (if(isnan(rate_conv), NULL, rate_conv) AS rate_conv) FROM cogs_uom)
SELECT *, TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM (
    SELECT
        'error' AS outcome, *, 'Missing Required Fields' AS error_type,
        'One or more required fields are missing.' AS error_description,
        1 AS flagging, 1 AS unit_id_na
    FROM units WHERE unit_id IS NULL
    UNION ALL
    SELECT 'passed', *, NULL, NULL, NULL, NULL FROM units WHERE unit_id IS NOT NULL
    UNION ALL
    SELECT
        'error', *, 'Duplicate Column', 'Duplicate records based on the specified columns.', 2, NULL
    FROM units
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY units) > 1)
