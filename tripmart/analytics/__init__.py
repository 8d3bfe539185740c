"""Analytical reports on the trip fact table.

Every report takes ``(spark, source)``. The source is a loaded warehouse, an input directory or a ``Star``.
"""
