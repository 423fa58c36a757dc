"""DataFrame -> DataFrame operators, one per business question.

Operators take DataFrames and keyword parameters, call no action and never
touch session settings, so Catalyst sees each report as one plan: filters and
projections reach the Parquet scans, lookups are broadcast only when Spark's
size estimate allows it, and every aggregation runs partial-then-final.
"""
