"""Preparing text and vectors for training language models, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame with
its own parameters, and the job that applies it to a folder of tables.  Nothing
else in the package imports this subpackage.
"""
