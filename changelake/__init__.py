"""Change-data-capture analytics on Spark.

The library turns row changes of a transactional shop database (inserts,
updates and deletes with before and after images) into an append-only change
log, latest-state tables, Type 2 slowly changing dimensions and fact tables,
checks them against schema contracts and data quality rules, and publishes
them to the Spark catalog.  Every operator is a DataFrame transformation; only
sinks and gates run actions.
"""

from changelake.session import configure

__all__ = ["configure"]
