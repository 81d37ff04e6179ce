-- New cases missing from the daily fact: the rise in confirmed cases beside the sum of new ones since the day before.
WITH fact AS (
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
), days AS (
    SELECT region, day, max(confirmed) AS confirmed, max(local_cases) AS local_cases
    FROM fact WHERE region IS NOT NULL AND day IS NOT NULL GROUP BY region, day
), known AS (
    SELECT region, day, confirmed, lag(day) OVER w AS from_day, lag(confirmed) OVER w AS before
    FROM days WHERE confirmed IS NOT NULL WINDOW w AS (PARTITION BY region ORDER BY day)
), compared AS (
    SELECT k.region, k.day, k.from_day, k.confirmed - k.before AS rise,
           CAST(coalesce((SELECT sum(d.local_cases) FROM days d
                          WHERE d.region = k.region AND d.day > k.from_day AND d.day <= k.day), 0) AS BIGINT) AS reported
    FROM known k WHERE k.from_day IS NOT NULL
)
SELECT region, day, from_day, rise, reported, rise - reported AS unreported FROM compared WHERE rise <> reported
