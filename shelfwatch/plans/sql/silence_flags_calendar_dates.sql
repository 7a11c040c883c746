SELECT * FROM silences_calendar
