, m AS (
  SELECT category, merchant, sum(amount) AS spend FROM fact WHERE txn_type = 'DEBIT' GROUP BY category, merchant
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY spend DESC, merchant NULLS FIRST) AS rn FROM m
)
SELECT category, CAST(count(*) AS BIGINT) AS merchants,
       max(CASE WHEN rn = 1 THEN merchant END) AS top_merchant,
       CAST(max(CASE WHEN rn = 1 THEN spend END) AS DECIMAL(32,2)) AS top_spend,
       CAST(sum(spend) AS DECIMAL(32,2)) AS total_spend,
       round(100.0 * CAST(max(CASE WHEN rn = 1 THEN spend END) AS DOUBLE) / CAST(sum(spend) AS DOUBLE), 2) AS top_share_pct
FROM r GROUP BY category
