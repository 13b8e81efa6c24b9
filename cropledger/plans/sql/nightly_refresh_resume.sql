-- uses: nightly_refresh
SELECT step_no, job, step_no < 6 AS skipped, passed_rows, error_rows FROM nightly_refresh
