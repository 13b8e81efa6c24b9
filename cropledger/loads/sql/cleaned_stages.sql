-- uses: typed_stages
SELECT * EXCLUDE (end_text) REPLACE (
    coalesce(pic, 'N/A') AS pic,
    coalesce(pic_2, 'N/A') AS pic_2,
    coalesce(try_cast(trunc(actual_population) AS BIGINT), 0) AS actual_population)
FROM typed_stages
