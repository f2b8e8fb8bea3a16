"""quarry: document search and analytics as plain Spark DataFrame jobs.

Full-text ranking (BM25 with phrase proximity), fuzzy and multi-field matching,
highlighting, geo-distance search, bucket and metric aggregations, sorting and
paging, keyed changes and bulk JSON/CSV movement -- all expressed with Spark's
own expressions, joins, aggregates and windows so that Catalyst plans them and
the work spreads over a cluster.
"""

__version__ = "0.1.0"
