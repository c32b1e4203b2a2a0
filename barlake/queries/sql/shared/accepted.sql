-- Distinct delivered records with a readable time, and their month.
SELECT DISTINCT *, year(ts)::INT AS year, month(ts)::INT AS month
FROM records
WHERE ts IS NOT NULL
