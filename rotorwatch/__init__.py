"""Wind-turbine telemetry analytics and predictive maintenance on Apache Spark."""

__version__ = "0.1.0"
