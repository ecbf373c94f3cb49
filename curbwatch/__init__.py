"""Analytics for a city's weather, traffic and sensor-registry feeds, built on PySpark."""

__version__ = "0.1.0"
