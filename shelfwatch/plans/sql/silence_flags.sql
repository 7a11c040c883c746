SELECT * FROM silences
