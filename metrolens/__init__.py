"""metrolens: transit ridership analytics as Spark DataFrame jobs.

From hourly origin-destination flows and station counts it builds station activity, typical
day profiles, pickup hotspots, zone and risk labels, weekend intensity, revenue opportunity,
corridor and link tables, feed health checks, correction merges and streaming updates.
"""

__version__ = "0.1.0"
