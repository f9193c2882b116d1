"""friendlens: batch and streaming analytics for a social network on Apache Spark.

The library answers questions about three tables -- profiles, friendships
(``associates``) and a page-visit log (``access_logs``) -- plus a feed of
profile edits and the raw comma-separated landing lines.  Every query is a
plain function from DataFrames to a DataFrame built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the scan and
pre-aggregates before every shuffle.
"""

__version__ = "0.1.0"
