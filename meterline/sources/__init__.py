"""Table readers and writers, and shared working directories for jobs."""
