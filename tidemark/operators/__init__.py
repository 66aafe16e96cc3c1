"""DataFrame operators: windows, rankings, ordered scans, changelog folds,
keyed-table lookups and write-through enrichment.

Each operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own aggregations, joins and window functions.
"""
