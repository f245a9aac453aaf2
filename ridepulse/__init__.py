"""Ride-hailing congestion, surge and weather analytics on Spark DataFrames.

The package turns raw trip and weather records and topic streams into
per-cell, per-bucket congestion and surge reports, derived booking requests
and driver pings, and hourly weather, as batch jobs or Structured Streaming
queries.
"""

__version__ = "0.1.0"
