"""pageflow: web-traffic analytics on Spark.

Builds daily traffic reports from tracked hits, lands them as JSON report
documents, flattens those into a date-partitioned raw zone, types and validates
the rows into a warehouse table and derives engagement KPIs, with incremental
(streaming) loads, data-quality checks and summaries by day, page and source.

Everything is a DataFrame-to-DataFrame function; I/O stays at the edges in
``pageflow.sources`` and ``pageflow.streaming``.
"""

__version__ = "0.1.0"
