"""Exceptions for job failures that an operator can act on."""


class TipsmithError(Exception):
    """Base class for all errors explicitly raised by this library."""


class SchemaError(TipsmithError):
    """Raised when a required input column is missing or has an incompatible type."""


class OutputExistsError(TipsmithError):
    """Raised when a job's output already exists."""


class MissingDatasetError(TipsmithError):
    """Raised when a job reads a dataset that does not exist."""


class ReconciliationError(TipsmithError):
    """Raised when a job's output does not reconcile with its input."""


class TooManyValuesError(TipsmithError):
    """Raised when a low-cardinality set, such as a table's months, exceeds its size limit."""


class NotConvergedError(TipsmithError):
    """Raised when an iterative fit reaches its iteration limit without converging."""
