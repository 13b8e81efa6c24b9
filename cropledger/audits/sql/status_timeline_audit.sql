-- uses: typed_stages
WITH stages AS (
    SELECT DISTINCT batch_id, gh_name, status, start_date, end_date FROM typed_stages),
paired AS (
    SELECT *, lead(status) OVER w AS next_status, lead(start_date) OVER w AS next_start_date
    FROM stages
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW w AS (PARTITION BY batch_id, gh_name ORDER BY start_date, end_date, status))
SELECT
    *,
    CASE WHEN end_date = DATE '2099-12-31' THEN 'left_open'
        WHEN end_date < next_start_date THEN 'gap' ELSE 'overlap' END AS problem,
    if(problem = 'left_open', NULL, abs(next_start_date - end_date))::INT AS days_off
FROM paired
WHERE end_date <> next_start_date
