"""Load crawled property listings into a history table and analyse them with Apache Spark."""

__version__ = "0.1.0"
