SELECT * FROM enriched_investments
