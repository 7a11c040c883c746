SELECT * FROM child_day
