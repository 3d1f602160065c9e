"""E-mail open-time prediction and send-time optimization on Apache Spark."""

__version__ = "0.1.0"
