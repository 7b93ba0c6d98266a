"""Exceptions for expected job failures, each raised with an actionable message."""


class SeisframeError(Exception):
    """Base class for all seisframe errors."""


class MissingInputError(SeisframeError, FileNotFoundError):
    """An input path does not exist."""


class InvalidFileError(SeisframeError, ValueError):
    """A raw file failed validation in strict mode."""


class InvalidSettingsError(SeisframeError, ValueError):
    """A job received an invalid or unsupported setting."""


class NotEnoughDataError(SeisframeError, ValueError):
    """The input has insufficient data for the job, such as a signal with no full segment."""


class InvalidModelError(SeisframeError, ValueError):
    """A stored model is malformed, too large to send to executors or incompatible with the input."""


class StorageError(SeisframeError, OSError):
    """A directory cannot safely be used for scratch data or results."""
