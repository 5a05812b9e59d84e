"""geopulse: geocoded event analytics on Spark.

Extracts protest, assault and fight events for a region from a raw event
table, cleans and deduplicates them, assigns each to the district polygons
that contain it, scores intensity, and publishes weekly, district and
provincial rollups, rankings, dashboard documents and data-quality profiles.
"""

__version__ = "0.1.0"
