"""rentwise: housing-affordability analytics on Apache Spark.

The library turns report-style statistical workbooks (building consents, a
rental price index and mortgage-rate series) into tidy tables, loads them as
raw tables, builds typed staging models and a region-by-month affordability
mart, and checks all of it with declarative data-quality rules.  Everything is
written as DataFrame -> DataFrame functions so that Catalyst plans the work and
the same code runs on a laptop or a large cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
