"""Shared, job-agnostic table operations that take DataFrames and column names.

All are designed for skewed input, where one key may hold a large share of the rows. Groups are reduced
before the shuffle, joins stay eligible for Spark's skew join optimization, and window partitions are
bounded by the number of dates, such as one row per worker and day.
"""
