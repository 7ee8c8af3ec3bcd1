"""Structured Streaming jobs over the two usage feeds.

Usage can arrive weeks late and must still be billed, so no job uses a watermark. Without one,
Spark's state store would grow without bound. Running totals are therefore stored in tables, and
each micro-batch reads and rewrites only the affected partitions.
"""
