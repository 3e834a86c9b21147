"""End-to-end batch jobs: the trip ETL and its validation, load and merge jobs."""
