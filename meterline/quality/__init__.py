"""Data quality audits of the raw trips: rejected rows, duplicates and inconsistent values."""
