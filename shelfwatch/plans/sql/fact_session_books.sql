SELECT * FROM fsb
