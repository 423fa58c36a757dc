"""MLlib models trained on the loyalty and delivery tables.

Features are built with DataFrame aggregations and joins; training and
scoring run in MLlib, so both scale with the cluster.  Every model splits its
rows into train and test by a hash of the row's key, so the split is
deterministic and needs no shuffle.
"""
