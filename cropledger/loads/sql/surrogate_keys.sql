SELECT *, surrogate_key IS NULL OR count(*) OVER (PARTITION BY surrogate_key) > 1 AS key_error
FROM (
    SELECT
        * REPLACE (if(isnan(bruto_kg), NULL, bruto_kg) AS bruto_kg),
        sku_name || '_' || gh_name || '_' || batch_number || '_' || harvest_date AS surrogate_key
    FROM daily_inbound)
