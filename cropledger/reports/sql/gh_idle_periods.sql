-- uses: typed_batches
WITH plantings AS (FROM typed_batches WHERE transplant_date <= batch_end_date),
first_free_days AS (
    SELECT DISTINCT gh_name, batch_end_date + 1 AS idle_start
    FROM plantings a
    WHERE NOT EXISTS (
        FROM plantings b
        WHERE b.gh_name = a.gh_name
            AND a.batch_end_date + 1 BETWEEN b.transplant_date AND b.batch_end_date))
SELECT
    gh_name, idle_start, min(transplant_date) - 1 AS idle_end,
    (min(transplant_date) - idle_start)::INT AS idle_days
FROM first_free_days JOIN plantings USING (gh_name)
WHERE transplant_date > idle_start
GROUP BY gh_name, idle_start
