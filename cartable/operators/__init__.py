"""Generic DataFrame operators with no school-specific logic.

They assume the data may be skewed: a single key, or duplicates of a single row, may make up a large share of it.
"""
