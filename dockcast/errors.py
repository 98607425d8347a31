"""Exceptions for expected job failures, so that a scheduler can distinguish them from crashes."""


class DockcastError(Exception):
    """Base class for all errors raised by this package."""


class NoArchiveError(DockcastError):
    """No publisher has a monthly archive that is eligible for the run."""


class NoTripsError(DockcastError):
    """The input contains no valid trips after cleaning."""


class MissingColumnsError(DockcastError):
    """A table is missing required columns."""


class ConstraintError(DockcastError):
    """Rows violate the target table's constraints. The table is left unchanged."""


class TooFewRowsError(DockcastError):
    """There are not enough rows to train and evaluate a model."""


class NoModelError(DockcastError):
    """A model is required, but none has been saved or published."""


class NoTableError(DockcastError):
    """A table was read before anything had been written to it."""
