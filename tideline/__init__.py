"""Flood and evacuation analytics on Spark.

From tagged map points, elevation samples and a sea-level rise, index both datasets on a
hexagonal grid, find the populated places that flood, match each with its nearest safe
city and harbour, and report who moves where and how each destination's population
changes. Every step is a DataFrame operator built from Spark's own expressions.
"""

__version__ = "0.1.0"
