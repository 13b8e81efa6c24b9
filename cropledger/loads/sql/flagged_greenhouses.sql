SELECT
    gh_code, gh_code_lama, coalesce(nama_gh, '') AS gh_long_name, phase, phase_breakdown,
    phase_complete, gh_type AS construction_type,
    coalesce(if(isnan(area_sqm), NULL, area_sqm), 0) AS area_sqm,
    coalesce(if(isnan(gable), NULL, gable), 0) AS no_of_gables,
    if(regexp_full_match(table_count, ' *[+-]?(\d+\.?\d*|\.\d+) *'),
        trunc(try_cast(table_count AS DOUBLE)), 0) AS no_of_tables,
    holes_or_polybag AS no_of_polybags, tandon AS tandon_name, tandon_netsuite, tank_assign,
    nullif(count(gh_code) OVER (PARTITION BY gh_code), 0) AS gh_name_count,
    (gh_code IS NULL)::INT AS gh_name_na,
    if(gh_name_count > 1, 1, 0) AS flagging,
    TIMESTAMP '2025-07-01 01:00:00' AS loading_datetime
FROM gh_construction
