-- uses: cogs_transaction_upsert
WITH months AS (
    SELECT
        date_trunc('month', usage_date)::DATE AS month_start, site, category_1,
        count(*) AS bookings, round(sum(coalesce(final_usage, 0)), 2) AS total_cost
    FROM cogs_transaction_upsert
    WHERE usage_date IS NOT NULL
    GROUP BY ALL)
SELECT m.*, p.total_cost AS previous_cost, m.total_cost / nullif(p.total_cost, 0) AS growth
FROM months m
LEFT JOIN months p ON p.month_start = m.month_start - INTERVAL 1 MONTH
    AND p.site IS NOT DISTINCT FROM m.site AND p.category_1 IS NOT DISTINCT FROM m.category_1
