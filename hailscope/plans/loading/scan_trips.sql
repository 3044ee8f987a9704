SELECT * FROM trips_jan
