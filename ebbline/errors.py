"""Custom exceptions raised by the jobs."""


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


class DataCheckError(ValueError):
    """Raised when the data violates a precondition of the next step."""


class NotFittedError(FileNotFoundError):
    """Raised when a directory does not contain complete fitted state."""
