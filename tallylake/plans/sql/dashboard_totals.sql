SELECT grouping(year) = 1 AS all_months, grouping(segment) = 1 AS all_segments, grouping(account_type) = 1 AS all_account_types,
       grouping(category) = 1 AS all_categories, year, month, segment, account_type, category,
       count(*) AS txn_count, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(CASE WHEN txn_type = 'DEBIT' THEN amount ELSE 0 END), 0) AS DECIMAL(22,2)) AS total_debit,
       CAST(coalesce(sum(CASE WHEN txn_type <> 'DEBIT' THEN amount ELSE 0 END), 0) AS DECIMAL(22,2)) AS total_credit
FROM fact GROUP BY CUBE ((year, month), segment, account_type, category)
