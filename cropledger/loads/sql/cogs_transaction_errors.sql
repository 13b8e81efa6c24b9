-- uses: typed_bookings
SELECT
    * EXCLUDE (synced_at),
    (usage_id IS NULL)::INT AS usage_id_null_flag,
    (quantity_used IS NULL)::INT AS quantity_used_null_flag,
    (usage_id IS NOT NULL AND quantity_used IS NOT NULL
        AND count(*) OVER (PARTITION BY usage_id, quantity_used) > 1)::INT AS duplicate_flag,
    TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM typed_bookings
QUALIFY usage_id_null_flag + quantity_used_null_flag + duplicate_flag > 0
