-- uses: failing_lots
SELECT
    date_trunc('month', synced_at)::DATE AS month_start, failed_rule, count(*) AS lots,
    count(*) FILTER (key_count = 1) AS loaded_anyway
FROM failing_lots
GROUP BY ALL
