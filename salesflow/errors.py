"""Errors raised when a job refuses to run."""


class SalesflowError(Exception):
    """Base class of the errors that this library raises on purpose."""


class MissingInputError(SalesflowError):
    """An input path does not exist."""


class EmptyInputError(SalesflowError):
    """An input exists but holds nothing to work on."""


class ConfigurationError(SalesflowError):
    """The session lacks a setting that the job needs."""
