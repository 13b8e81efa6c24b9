-- uses: cogs_transaction_upsert
WITH RECURSIVE rules AS (
    FROM cogs_uom
    WHERE unit_id IS NOT NULL AND unit_name_yes IS NOT NULL AND unit_name_conv IS NOT NULL
        AND rate_conv > 0 AND isfinite(rate_conv)
    QUALIFY row_number() OVER (
        PARTITION BY unit_name_yes ORDER BY unit_id, unit_name_conv, rate_conv) = 1),
factors (units, base_unit, factor) AS (
    SELECT unit_name_yes, unit_name_yes, 1::DOUBLE FROM rules WHERE unit_name_yes = unit_name_conv
    UNION ALL
    SELECT unit_name_yes, base_unit, rate_conv * factor
    FROM rules JOIN factors ON units = unit_name_conv AND units <> unit_name_yes)
SELECT item_name, base_unit, count(*) AS bookings, sum(quantity_used * factor) AS base_quantity
FROM cogs_transaction_upsert LEFT JOIN factors USING (units)
GROUP BY ALL
