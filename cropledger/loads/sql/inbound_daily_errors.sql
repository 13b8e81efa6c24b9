-- uses: checked_totals
SELECT
    * RENAME (batch_id AS batch_number), '2025-07-01' AS error_date,
    TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM checked_totals
WHERE error_reason IS NOT NULL
