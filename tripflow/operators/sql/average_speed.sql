SELECT source_month, trip_distance, trip_duration, average_speed FROM laid_out
