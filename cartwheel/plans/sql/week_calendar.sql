SELECT * FROM week_calendar
