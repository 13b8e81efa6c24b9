WITH RECURSIVE links AS (
    SELECT gh_code_lama AS old_code, min(gh_code) AS new_code
    FROM gh_construction
    WHERE gh_code_lama <> gh_code
    GROUP BY ALL),
resolved (old_code, current_code, hops) AS (
    SELECT old_code, new_code, 1 FROM links WHERE new_code NOT IN (SELECT old_code FROM links)
    UNION ALL
    SELECT links.old_code, current_code, hops + 1
    FROM links JOIN resolved ON resolved.old_code = links.new_code)
SELECT
    old_code, current_code, hops, hops IS NULL AS in_cycle,
    (SELECT count(*) FROM daily_inbound WHERE gh_name = links.old_code) AS inbound_rows
FROM links LEFT JOIN resolved USING (old_code)
