SELECT
    'passed' AS outcome, gh_name, pic_1 AS farmer_name, block_leader, agronomist,
    hand_over_date AS ho_date, end_date_helper AS end_date,
    TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM pic_allocation
WHERE gh_name IS NOT NULL
UNION ALL
SELECT 'error', *, NULL
FROM pic_allocation
WHERE gh_name IS NULL OR pic_1 IS NULL OR block_leader IS NULL OR agronomist IS NULL
    OR hand_over_date IS NULL OR end_date_helper IS NULL
