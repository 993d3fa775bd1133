-- voter_retention: DuckDB statement of the job's result over the tables as views.
WITH years AS (SELECT DISTINCT user_id, year(ts AT TIME ZONE 'UTC') AS year FROM ratings WHERE ts IS NOT NULL),
cohorts AS (SELECT user_id, min(year) AS cohort FROM years GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT cohort, year, cohort_size, count(*) AS active, count(*) / cohort_size AS share
FROM years JOIN cohorts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, year, cohort_size
