SELECT 'fact_transactions' AS table_name, year, month, CAST(count(*) AS BIGINT) AS rows FROM fact GROUP BY year, month
UNION ALL
SELECT 'monthly_spend_by_customer', year, month, CAST(count(*) AS BIGINT) FROM monthly_spend GROUP BY year, month
UNION ALL
SELECT 'category_summary_monthly', year, month, CAST(count(*) AS BIGINT) FROM category_monthly GROUP BY year, month
UNION ALL
SELECT 'account_summary', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT) FROM account_mart
UNION ALL
SELECT 'portfolio_summary', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT) FROM portfolio
