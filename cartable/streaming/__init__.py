"""Streaming jobs. Each takes a lakehouse and streaming DataFrames, and returns the query it started.

Messages may arrive arbitrarily late and more than once, but must be processed exactly once. A watermark would
drop late messages, and without one the state store would grow unbounded. These jobs therefore keep their state
in tables, which each micro-batch filters to its own weeks or keys before any shuffle.
"""
