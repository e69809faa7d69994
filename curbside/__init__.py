"""Spark jobs behind a parking-ticket map dashboard.

The package turns a large table of geocoded parking tickets, a feed of
violation-code definitions and raw pages of parking-meter records into the
tables a map dashboard shows: ticket counts per location, colours and hover
text for each point, pie-chart shares per code label, totals and the filter
panel's option lists.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can push filters into the Parquet scan,
prune columns and aggregate partially before each shuffle.
"""

__all__ = ["schema", "session", "jobs"]
