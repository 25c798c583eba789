"""Custom exceptions raised by quarterbook jobs."""


class QuarterbookError(Exception):
    """Base class for all exceptions in this package."""


class DataCheckError(QuarterbookError):
    """A strict data quality check found invalid rows."""


class RequestError(QuarterbookError, ValueError):
    """A requested period, variable, section or table is invalid or unavailable."""


class ConcurrentWriteError(QuarterbookError):
    """Another writer committed to a store first."""


class StorageError(QuarterbookError):
    """A file could not be fetched. Unlike corrupt content, this fails the task so that Spark retries it."""
