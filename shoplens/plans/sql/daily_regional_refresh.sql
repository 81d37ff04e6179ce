-- Rows each regional target holds for the latest successfully fetched day.
WITH d AS (SELECT max(request_day) AS day FROM case_feed WHERE result_code = '00' AND items IS NOT NULL)
SELECT 'daily_cases' AS name, count(*) AS row_count FROM (
WITH fact AS (
    SELECT DISTINCT
        i.gubun AS region,
        CAST(TRY_STRPTIME(i.std_day, '%Y-%m-%d') AS DATE) AS day,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.death_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(i.death_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS deaths,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.def_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(i.def_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS confirmed,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.local_occ_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(i.local_occ_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS local_cases,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.qur_rate, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(replace(i.qur_rate, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS case_rate
    FROM (
        SELECT unnest(items) AS i FROM case_feed
        WHERE result_code = '00' AND items IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_day ORDER BY fetched_at DESC) = 1
    )
    WHERE coalesce(i.gubun NOT IN ('합계', '검역'), true)
)
SELECT region, day, deaths, confirmed, local_cases, case_rate FROM fact
) x WHERE x.day = (SELECT day FROM d)
UNION ALL SELECT 'density', count(*) FROM (
WITH fact AS (
    SELECT DISTINCT
        i.gubun AS region,
        CAST(TRY_STRPTIME(i.std_day, '%Y-%m-%d') AS DATE) AS day,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.death_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(i.death_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS deaths,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.def_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(i.def_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS confirmed,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.local_occ_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(i.local_occ_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS local_cases,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.qur_rate, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(replace(i.qur_rate, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS case_rate
    FROM (
        SELECT unnest(items) AS i FROM case_feed
        WHERE result_code = '00' AND items IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_day ORDER BY fetched_at DESC) = 1
    )
    WHERE coalesce(i.gubun NOT IN ('합계', '검역'), true)
)
SELECT f.region, CAST(ceil(CASE WHEN r.area <> 0 THEN r.population::DOUBLE / r.area END) AS BIGINT) AS density,
       f.case_rate, f.day, CAST(('0x' || substr(md5(coalesce(f.region, chr(0)) || '|' || coalesce(strftime(f.day, '%Y-%m-%d'), chr(0))), 1, 15)) AS BIGINT) AS id
FROM fact f JOIN region_stats r ON f.region = r.region
) x WHERE x.day = (SELECT day FROM d)
UNION ALL SELECT 'vaccination', count(*) FROM (
WITH fact AS (
    SELECT DISTINCT
        i.gubun AS region,
        CAST(TRY_STRPTIME(i.std_day, '%Y-%m-%d') AS DATE) AS day,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.death_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(i.death_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS deaths,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.def_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(i.def_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS confirmed,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.local_occ_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(i.local_occ_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS local_cases,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.qur_rate, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(replace(i.qur_rate, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS case_rate
    FROM (
        SELECT unnest(items) AS i FROM case_feed
        WHERE result_code = '00' AND items IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_day ORDER BY fetched_at DESC) = 1
    )
    WHERE coalesce(i.gubun NOT IN ('합계', '검역'), true)
), wide AS (
    SELECT region, day, avg(dose_count) FILTER (WHERE dose = 'V3') AS v3 FROM dose_counts GROUP BY region, day
)
SELECT f.region, f.day, CAST(ceil(CASE WHEN r.population <> 0 THEN w.v3 / r.population::DOUBLE END * 100000.0) AS BIGINT) AS third_dose_rate,
       f.case_rate, CAST(('0x' || substr(md5(coalesce(f.region, chr(0)) || '|' || coalesce(strftime(f.day, '%Y-%m-%d'), chr(0))), 1, 15)) AS BIGINT) AS id
FROM fact f JOIN region_stats r ON f.region = r.region JOIN wide w ON f.region = w.region AND f.day = w.day
) x WHERE x.day = (SELECT day FROM d)
UNION ALL SELECT 'facility', count(*) FROM (
WITH fact AS (
    SELECT DISTINCT
        i.gubun AS region,
        CAST(TRY_STRPTIME(i.std_day, '%Y-%m-%d') AS DATE) AS day,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.death_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(i.death_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS deaths,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.def_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(i.def_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS confirmed,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.local_occ_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(i.local_occ_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS local_cases,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.qur_rate, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(replace(i.qur_rate, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS case_rate
    FROM (
        SELECT unnest(items) AS i FROM case_feed
        WHERE result_code = '00' AND items IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_day ORDER BY fetched_at DESC) = 1
    )
    WHERE coalesce(i.gubun NOT IN ('합계', '검역'), true)
)
SELECT f.region, CAST(ceil(CASE WHEN r.population <> 0 THEN c.facility_count::DOUBLE / r.population::DOUBLE END * 100000.0) AS BIGINT) AS facility_rate,
       f.case_rate, f.day, CAST(('0x' || substr(md5(coalesce(f.region, chr(0)) || '|' || coalesce(strftime(f.day, '%Y-%m-%d'), chr(0))), 1, 15)) AS BIGINT) AS id
FROM fact f JOIN region_stats r ON f.region = r.region JOIN facility_counts c ON f.region = c.region
) x WHERE x.day = (SELECT day FROM d)
UNION ALL SELECT 'weekday', count(*) FROM (
WITH fact AS (
    SELECT DISTINCT
        i.gubun AS region,
        CAST(TRY_STRPTIME(i.std_day, '%Y-%m-%d') AS DATE) AS day,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.death_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(i.death_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS deaths,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.def_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(i.def_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS confirmed,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.local_occ_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(replace(i.local_occ_cnt, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS local_cases,
        CASE WHEN regexp_full_match(regexp_replace(replace(i.qur_rate, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(replace(i.qur_rate, ',', ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS case_rate
    FROM (
        SELECT unnest(items) AS i FROM case_feed
        WHERE result_code = '00' AND items IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY request_day ORDER BY fetched_at DESC) = 1
    )
    WHERE coalesce(i.gubun NOT IN ('합계', '검역'), true)
), daily AS (
    SELECT day, coalesce(sum(local_cases), 0) AS total, upper(strftime(day, '%a')) AS wd
    FROM fact WHERE day IS NOT NULL GROUP BY day
)
SELECT day,
       CAST(sum(CASE WHEN wd = 'MON' THEN total ELSE 0 END) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS mon,
       CAST(sum(CASE WHEN wd = 'TUE' THEN total ELSE 0 END) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS tue,
       CAST(sum(CASE WHEN wd = 'WED' THEN total ELSE 0 END) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS wed,
       CAST(sum(CASE WHEN wd = 'THU' THEN total ELSE 0 END) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS thu,
       CAST(sum(CASE WHEN wd = 'FRI' THEN total ELSE 0 END) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS fri,
       CAST(sum(CASE WHEN wd = 'SAT' THEN total ELSE 0 END) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sat,
       CAST(sum(CASE WHEN wd = 'SUN' THEN total ELSE 0 END) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS sun
FROM daily
) x WHERE x.day = (SELECT day FROM d)
