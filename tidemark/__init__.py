"""tidemark: event-time analytics on Spark.

Window counts and sums over page views and bids, top-N rankings, keyword
reports, keyed-table lookups with write-through, changelog folding with
expiry, JSON and text typing — all as DataFrame and Structured Streaming
jobs.  Every public function takes and returns DataFrames or Columns; the
``plans`` package wires them into the named jobs.
"""

__version__ = "0.1.0"
