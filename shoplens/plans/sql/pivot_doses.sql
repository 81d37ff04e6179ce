-- Dose counts from long to wide, repeated entries averaged.
SELECT region, day,
       avg(dose_count) FILTER (WHERE dose = 'V1') AS v1,
       avg(dose_count) FILTER (WHERE dose = 'V2') AS v2,
       avg(dose_count) FILTER (WHERE dose = 'V3') AS v3,
       avg(dose_count) FILTER (WHERE dose = 'V4') AS v4
FROM dose_counts GROUP BY region, day
