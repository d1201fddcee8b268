, f AS (SELECT year, month, min(ingest_date) AS first_batch FROM stored GROUP BY year, month),
l AS (
  SELECT s.ingest_date, datediff('day', s.txn_date, CAST(s.ingest_date AS DATE)) AS lag
  FROM stored s JOIN f ON s.year = f.year AND s.month = f.month WHERE s.ingest_date > f.first_batch
)
SELECT ingest_date, CAST(count(*) AS BIGINT) AS late_rows, CAST(min(lag) AS INTEGER) AS min_lag_days,
       round(avg(lag), 1) AS avg_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM l GROUP BY ingest_date ORDER BY ingest_date
