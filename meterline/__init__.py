"""Batch and streaming jobs for cab trip records, on Apache Spark."""
