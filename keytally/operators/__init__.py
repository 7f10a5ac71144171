"""Relational steps over DataFrames: records, frequency, comparison, joins,
sketches, profiling, typing and merging."""
