SELECT locationid, hour_start, trips FROM hourly
