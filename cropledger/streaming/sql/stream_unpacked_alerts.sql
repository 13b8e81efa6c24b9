-- uses: typed_weighings
WITH picks AS (
    SELECT gh_name, harvest_date, min(synced_at) AS weighed_at
    FROM typed_weighings
    WHERE gh_name IS NOT NULL AND harvest_date IS NOT NULL
    GROUP BY ALL),
packed AS (
    SELECT gh_actual AS gh_name, tanggal_panen AS harvest_date, min(synced_at) AS packed_at
    FROM packing_house
    GROUP BY ALL),
clock AS (
    SELECT max(synced_at)
    FROM (SELECT synced_at FROM daily_inbound UNION ALL SELECT synced_at FROM packing_house))
FROM (
    SELECT *, CASE WHEN packed_at > weighed_at + INTERVAL 72 HOUR THEN 'late'
        WHEN packed_at IS NULL AND weighed_at + INTERVAL 72 HOUR < (FROM clock) THEN 'missing'
        END AS alert
    FROM picks LEFT JOIN packed USING (gh_name, harvest_date))
WHERE alert IS NOT NULL
