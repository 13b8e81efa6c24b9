-- uses: flagged_greenhouses
SELECT if(flagging = 1, 'error', 'passed') AS outcome, * FROM flagged_greenhouses
UNION ALL
SELECT 'error', * FROM flagged_greenhouses
WHERE regexp_matches(gh_code, '^ | $|[\t-\r\x85\pZ]{2}')
