SELECT txn_id, CAST(count(*) AS BIGINT) AS copies, min(txn_date) AS first_date, max(txn_date) AS last_date
FROM stored GROUP BY txn_id HAVING count(*) > 1
