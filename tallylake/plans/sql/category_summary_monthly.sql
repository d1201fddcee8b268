SELECT year, month, category, txn_count, total_amount, avg_amount, max_amount FROM category_monthly
