-- uses: failing_lots
SELECT
    f.* EXCLUDE (synced_at, key_count, failed_rule),
    'PK_CHECK_FAILURE' AS error_type,
    'Duplicate primary key or missing required field(s).' AS error_description,
    1 AS flagging,
    if(tanggal_panen IS NULL, 'True', 'False') AS tanggal_panen_na,
    if(harvest_name_final IS NULL, 'True', 'False') AS harvest_name_final_na,
    (bruto_kg IS NULL)::DOUBLE AS bruto_kg_na,
    (netto_kg IS NULL)::DOUBLE AS netto_kg_na,
    (waste_tangkai IS NULL)::DOUBLE AS waste_tangkai_na,
    (waste_buah_busuk IS NULL)::DOUBLE AS waste_buah_busuk_na,
    (key_count > 1)::INT AS duplicate_flag,
    harvest_name_count,
    TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM failing_lots f
LEFT JOIN (
    SELECT tanggal_proses, count(tanggal_panen) AS harvest_name_count
    FROM packing_house GROUP BY ALL) USING (tanggal_proses)
