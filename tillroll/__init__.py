"""Retail customer analytics on Spark.

Cleans landed invoice lines, scores customers by recency, frequency and
monetary value (RFM), labels value segments, measures monthly cohort
retention, clusters customers with K-Means and writes dashboard reports.
Every step is a DataFrame-to-DataFrame function; the `plans` package wires
them into jobs that read a folder of Parquet tables.
"""

from tillroll.config import NOTEBOOK, PIPELINE, SQL, Profile, profile_named

__all__ = ["NOTEBOOK", "PIPELINE", "SQL", "Profile", "profile_named"]
