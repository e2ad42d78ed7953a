"""Build, maintain and search an insurer's contact table on Spark."""

__version__ = "0.1.0"
