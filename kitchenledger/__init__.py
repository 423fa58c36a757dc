"""kitchenledger: loyalty and delivery analytics as Spark DataFrame jobs.

The package answers the business questions of two small food businesses -- a
restaurant loyalty programme and a pizza delivery service -- over tables that
may hold anything from a few rows to many terabytes:

* ``sources``    explicit table schemas, readers and restart-safe table storage
* ``functions``  column expressions shared by the operators (cleaning, time, rounding)
* ``operators``  ``DataFrame -> DataFrame`` transformations, one per question
* ``plans``      jobs that read the tables from a folder, run operators and store answers
* ``streaming``  Structured Streaming versions of the incremental reports
* ``models``     MLlib models trained on the same tables

Operators never call an action and never change session settings; jobs in
``plans`` and ``streaming`` are the only code that writes.
"""

__version__ = "0.5.0"
