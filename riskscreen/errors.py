"""Exception types that callers may want to handle separately."""


class InvalidDataError(ValueError):
    """Raised when the input violates a validation rule enforced by the job."""


class ModelUnavailableError(LookupError):
    """Raised when the registry has no usable model for the request."""


class TooManyRowsError(RuntimeError):
    """Raised when a table expected to be small, such as a list of years, exceeds its row limit."""
