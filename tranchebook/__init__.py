"""Month-end reporting and analytics for structured bond portfolios, built on Spark."""

__version__ = "0.2.0"
