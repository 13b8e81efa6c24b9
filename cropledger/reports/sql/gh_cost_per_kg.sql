-- uses: usable_weighings, cogs_transaction_upsert, known_greenhouses
WITH harvest AS (
    SELECT gh_name, date_trunc('quarter', harvest_date)::DATE AS quarter_start, sum(bruto_kg) AS kg
    FROM usable_weighings
    GROUP BY ALL),
spending AS (
    SELECT
        usage_location AS gh_name, date_trunc('quarter', usage_date)::DATE AS quarter_start,
        round(sum(final_usage), 2) AS spent
    FROM cogs_transaction_upsert
    WHERE usage_date IS NOT NULL
    GROUP BY ALL)
SELECT
    gh_name, quarter_start, coalesce(kg, 0) AS bruto_kg, coalesce(spent, 0) AS total_cost,
    total_cost / kg AS cost_per_kg
FROM harvest FULL JOIN spending USING (gh_name, quarter_start)
WHERE gh_name IN (FROM known_greenhouses)
