"""Record layout shared by the landing folder and the live feed."""

# A received line with its receipt envelope: sequence number and arrival time.
LANDING_SCHEMA = "line_id BIGINT, arrival_time TIMESTAMP, line STRING"
