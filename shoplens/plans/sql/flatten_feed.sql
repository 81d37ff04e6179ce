-- One raw row per item of every successful feed fetch.
SELECT request_day, fetched_at, i.gubun, i.death_cnt, i.def_cnt, i.local_occ_cnt, i.qur_rate, i.std_day
FROM (SELECT request_day, fetched_at, unnest(items) AS i FROM case_feed
      WHERE result_code = '00' AND items IS NOT NULL)
