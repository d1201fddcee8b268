SELECT * FROM account_mart
