"""Jobs: read the input tables from a folder, run operators, store answers.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that
store tables write them under the session's shared checkpoint folder through
:class:`kitchenledger.sources.store.TableStore` and return the stored table
read back, so a rerun or a restart after a stop replaces answers without
doubling them.
"""
