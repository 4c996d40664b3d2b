"""Demand analytics and dynamic tariffs for electric-vehicle charging networks, on Spark."""

__version__ = "0.2.0"
