WITH RECURSIVE enrolments AS (
    SELECT id_farmer, translate(regexp_replace(farmer_name, '[\t-\r\x85\pZ]', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM mitra_group
    WHERE id_farmer IS NOT NULL),
reached (id_farmer, other) AS (
    SELECT id_farmer, id_farmer FROM enrolments
    UNION
    SELECT reached.id_farmer, b.id_farmer
    FROM reached
    JOIN enrolments a ON a.id_farmer = reached.other
    JOIN enrolments b ON b.folded = a.folded AND a.folded <> '')
SELECT
    reached.id_farmer, min(other) AS person_id, count(DISTINCT other) AS person_ids,
    count(*) AS person_rows
FROM reached JOIN enrolments ON enrolments.id_farmer = other
GROUP BY ALL
