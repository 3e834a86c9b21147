"""Structured Streaming jobs over files that arrive in a landing directory.

Meter records can arrive weeks late or have incorrect timestamps, so no job sets a watermark: it
would drop late rows, and a single future timestamp would close every open window. Low-cardinality
aggregations use Spark's state store. Jobs whose key count grows with time or data volume merge each
micro-batch into their output table instead, to avoid unbounded state in executor memory.

Each `*_writer` function returns a `DataStreamWriter` with its checkpoint location configured. Set a
trigger and start it, or pass it to `arrivals.run_available_now`.
"""
