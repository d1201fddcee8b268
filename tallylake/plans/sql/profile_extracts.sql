, cells AS (
  SELECT table_name, ingest_date, column_name, v FROM (
  SELECT 'txn_feed' AS table_name, * FROM txn_feed UNPIVOT INCLUDE NULLS (v FOR column_name IN (txn_id, account_id, txn_date, amount, txn_type, category, merchant, source_file))
  UNION ALL BY NAME
  SELECT 'account_feed' AS table_name, * FROM account_feed UNPIVOT INCLUDE NULLS (v FOR column_name IN (account_id, customer_id, account_type, open_date, balance, status))
  UNION ALL BY NAME
  SELECT 'customer_feed' AS table_name, * FROM customer_feed UNPIVOT INCLUDE NULLS (v FOR column_name IN (customer_id, name, email, city, segment, signup_date))
  UNION ALL BY NAME
  SELECT 'trade_feed' AS table_name, * FROM trade_feed UNPIVOT INCLUDE NULLS (v FOR column_name IN (investment_id, customer_id, product, units, price, trade_date)))
),
first_seen AS (SELECT table_name, column_name, v, min(ingest_date) AS ingest_date FROM cells WHERE v IS NOT NULL GROUP BY ALL),
tops AS (
  SELECT table_name, ingest_date, column_name, v, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY table_name, ingest_date, column_name, v
  QUALIFY row_number() OVER (PARTITION BY table_name, ingest_date, column_name ORDER BY count(*) DESC, v) = 1
)
SELECT c.table_name, c.ingest_date, c.column_name, count(*) AS rows, count(*) FILTER (v IS NULL) AS nulls,
       count(*) FILTER (regexp_full_match(v, ' *')) AS blanks,
       count(*) FILTER (NOT regexp_full_match(v, ' *') AND (v LIKE ' %' OR v LIKE '% ')) AS padded,
       count(DISTINCT v) AS distinct_values,
       (SELECT count(*) FROM first_seen s WHERE s.table_name = c.table_name AND s.column_name = c.column_name AND s.ingest_date = c.ingest_date) AS new_values,
       max(length(v)) AS max_length,
       (SELECT t.v FROM tops t WHERE t.table_name = c.table_name AND t.column_name = c.column_name AND t.ingest_date = c.ingest_date) AS top_value,
       coalesce((SELECT t.n FROM tops t WHERE t.table_name = c.table_name AND t.column_name = c.column_name AND t.ingest_date = c.ingest_date), 0) AS top_count
FROM cells c GROUP BY c.table_name, c.ingest_date, c.column_name
