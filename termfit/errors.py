"""Exceptions raised when a job fails because of its input, settings or output path."""


class TermfitError(Exception):
    """Base class for all errors that the caller can fix."""


class InvalidSettingsError(TermfitError, ValueError):
    """An argument or a session setting is out of range."""


class EmptyInputError(TermfitError, ValueError):
    """A job requires at least one valid row but found none."""


class RejectedInputError(TermfitError, ValueError):
    """A job encountered invalid input in strict mode."""


class OutputExistsError(TermfitError, FileExistsError):
    """The output path already exists. Jobs never implicitly overwrite existing output."""


class DivergedError(TermfitError, ArithmeticError):
    """Training overflowed a double or cannot converge to its tolerance."""
