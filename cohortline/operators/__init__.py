"""The study's table operators: DataFrame-to-DataFrame transformations.

Data may be heavily skewed on any member, feed or record id. The operators handle skew in two ways.
Before applying a window, they aggregate to one row per day, so partition size is bounded by the number of
calendar days. Where raw rows have to be joined, `skew.salted_join` spreads hot keys over many tasks.
"""
