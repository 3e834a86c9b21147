"""Column expressions: wall-clock time, money, CSV text, trip measures and cleaning rules.

Expressions used by nearly every job are built as SQL strings. A string takes one JVM call, whereas
the same expression built from `Column` operators takes hundreds.
"""
