"""Spark pipelines for cleaning for-hire trip records, modeling tips and reporting on the model."""

__version__ = "0.1.0"
