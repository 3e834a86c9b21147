"""Reports on cleaned trips: demand by location and time, fares and payments."""
