SELECT * FROM branch_daily
