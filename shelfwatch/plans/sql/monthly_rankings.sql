SELECT * FROM rankings
