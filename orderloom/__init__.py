"""Load, clean and analyse retail order feeds on Apache Spark."""

__version__ = "0.1.0"
