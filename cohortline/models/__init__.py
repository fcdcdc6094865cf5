"""Regression models fitted on Spark.

Member-level data is never collected to the driver. Spark aggregates it per model, or per model and
follow-up day, and only those aggregates, whose size is bounded by the number of days, are passed to
the small NumPy step that updates the coefficients.
"""
