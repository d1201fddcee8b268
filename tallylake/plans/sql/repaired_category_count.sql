, valid_raw AS (
  SELECT ingest_date, category AS raw_category, txn_type AS raw_type,
         array_to_string(list_transform(string_split(trim(category, ' '), ' '),
                                        lambda w: upper(w[1]) || lower(w[2:])), ' ') AS category,
         upper(trim(txn_type, ' ')) AS txn_type
  FROM txn_checked WHERE reject_reason IS NULL
)
SELECT b.ingest_date,
       CAST(coalesce(count(v.ingest_date), 0) AS BIGINT) AS valid_rows,
       CAST(coalesce(sum(CASE WHEN v.category IS NOT NULL AND v.category <> v.raw_category THEN 1 ELSE 0 END), 0) AS BIGINT) AS repaired_categories,
       CAST(coalesce(sum(CASE WHEN v.txn_type IS NOT NULL AND v.txn_type <> v.raw_type THEN 1 ELSE 0 END), 0) AS BIGINT) AS repaired_types
FROM (SELECT DISTINCT ingest_date FROM txn_feed) b LEFT JOIN valid_raw v ON b.ingest_date = v.ingest_date
GROUP BY b.ingest_date
