"""Batch jobs. Each public ``name(spark, folder)`` function reads the input tables
from ``folder`` and returns the job's result as a DataFrame; the building blocks
beside them take DataFrames and output paths so they can be reused on any input.
"""
