"""Event and log analytics on Spark.

Decodes HTTP traffic dumps, login files, click, order, payment and sales
records, and computes dashboards, alerts, joins, rankings and reports over
them as DataFrame plans that run unchanged from a laptop to a cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
