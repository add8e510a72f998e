"""fleetlake: Spark-native analytics for city bus fleet telemetry.

The package turns landed feed responses and message streams into typed tables,
keeps an hourly partitioned lake of running-bus counts, serves the latest
snapshot enriched with operator and region, counts parked vehicles per
operator, builds the line catalog from stored web pages, and grades the
published models against data-quality rules.  Everything is expressed with
DataFrame, Spark SQL and Structured Streaming built-ins.
"""

__version__ = "0.1.0"
