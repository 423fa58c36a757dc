"""Structured Streaming versions of the incremental reports.

Every stream job reads its input table as a file stream (new files landing in
a table folder are picked up), keeps its checkpoint and its output under the
session's shared checkpoint folder, and runs with ``availableNow`` so a call
processes whatever has arrived and stops.  Stopping and restarting at any
point neither loses nor doubles input: offsets and aggregation state live in
the checkpoint, and sinks are either Spark's exactly-once file sink or a
changelog table whose micro-batches are keyed by batch id.
"""
