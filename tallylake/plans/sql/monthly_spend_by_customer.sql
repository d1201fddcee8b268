SELECT year, month, customer_id, segment, txn_count, total_debit, total_credit,
       CAST(total_credit - total_debit AS DECIMAL(23,2)) AS net_flow FROM monthly_spend
