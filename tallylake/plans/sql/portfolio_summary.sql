SELECT * FROM portfolio
