WITH bookings AS (
    SELECT
        usage_id, synced_at, usage_date, usage_month,
        if(isnan(quantity_used), NULL, quantity_used) AS quantity_used,
        if(isnan(unit_price), NULL, unit_price) AS unit_price,
        if(isnan(usage_value), NULL, usage_value) AS usage_value,
        if(isnan(kurs), NULL, kurs) AS kurs,
        if(isnan(final_usage), NULL, final_usage) AS final_usage
    FROM cogs_transaction)
SELECT
    *,
    (abs(usage_value - quantity_used * unit_price) > 0.01 + 0.001 * abs(quantity_used * unit_price))
        IS TRUE AS bad_value,
    (abs(final_usage - usage_value * kurs) > 0.01 + 0.001 * abs(usage_value * kurs))
        IS TRUE AS bad_conversion,
    (usage_month <> month(usage_date)) IS TRUE AS bad_month
FROM bookings
WHERE bad_value OR bad_conversion OR bad_month
