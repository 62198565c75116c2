"""Manufacturing traceability and quality analytics on Spark.

Links module test records to their latest assembly attempt, reports
defective modules with work-order and error context, turns assembly failure
counters into labelled reject rows and mirrors operational tables as cleaned
text, with keyed upserts and resumable incremental runs.
"""

__version__ = "0.1.0"
