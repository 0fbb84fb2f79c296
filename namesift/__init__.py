"""Profile, score, clean and monitor columns of personal names with Apache Spark."""

__version__ = "0.1.0"
