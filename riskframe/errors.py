"""Exceptions that fail a job with an actionable error message."""


class RiskframeError(Exception):
    """Base class for all exceptions explicitly raised by this package."""


class MissingInputError(RiskframeError, FileNotFoundError):
    """A required directory, table, feature matrix or model does not exist."""


class OutputExistsError(RiskframeError, FileExistsError):
    """The output path already exists. Jobs replace existing output only on request and never delete it."""


class InvalidDataError(RiskframeError, ValueError):
    """The input exists but cannot be processed correctly."""


class NoLabelsError(InvalidDataError):
    """The input has no labelled rows, so no model can be fitted."""
