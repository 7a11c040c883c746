SELECT * FROM rankings_per_month
