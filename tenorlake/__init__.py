"""A Spark data lake and analytics library for macroeconomic and interest-rate series."""

__version__ = "0.2.0"
