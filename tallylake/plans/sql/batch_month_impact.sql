, v AS (SELECT ingest_date, year, month, CAST(count(*) AS BIGINT) AS valid_rows FROM clean_txn GROUP BY ALL),
n AS (SELECT ingest_date, year, month, CAST(count(*) AS BIGINT) AS new_rows FROM stored GROUP BY ALL)
SELECT v.ingest_date, v.year, v.month, v.valid_rows, coalesce(n.new_rows, 0) AS new_rows,
       v.valid_rows - coalesce(n.new_rows, 0) AS already_present
FROM v LEFT JOIN n ON v.ingest_date = n.ingest_date AND v.year = n.year AND v.month = n.month
