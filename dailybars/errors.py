"""Exceptions for job failures caused by invalid input rather than by a bug."""


class InputError(RuntimeError):
    """The input cannot be processed; the job's output was left unchanged."""


class EmptyResultError(InputError):
    """The result is empty, usually because of wrong tickers, a wrong date range or a vendor outage."""


class HeaderError(InputError):
    """A table is missing required columns."""


class KeyViolationError(InputError):
    """Rows violate a primary or foreign key constraint of the warehouse."""
