"""Custom exceptions raised by the library."""


class InvalidRequestError(ValueError):
    """Raised when a request is invalid for the given table.

    `reason` is a short, stable error code such as ``bad_feature``, which the request queues report as a status.
    """

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


class UnreadableSourceError(OSError):
    """Raised when a dataset or saved model is missing or cannot be read."""
