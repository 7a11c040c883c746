SELECT * FROM spikes_calendar
