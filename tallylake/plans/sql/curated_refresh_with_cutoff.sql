, cut_months AS (
  SELECT DISTINCT year, month FROM stored WHERE ingest_date <= '2026-07-01'
)
SELECT 1 AS run, f.year, f.month, CAST(count(*) AS BIGINT) AS fact_rows
FROM fact f JOIN cut_months c ON f.year = c.year AND f.month = c.month GROUP BY f.year, f.month
UNION ALL
SELECT 2, year, month, CAST(count(*) AS BIGINT) FROM fact GROUP BY year, month
