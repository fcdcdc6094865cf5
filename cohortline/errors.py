"""Errors and warnings that a study job can raise."""


class StudyError(Exception):
    """Base class for errors that fail a study job."""


class SchemaMismatchError(StudyError):
    """A source table is missing a declared column, or the column has the wrong data type."""


class InvariantError(StudyError):
    """Study tables are inconsistent with each other or violate the study's rules."""


class MissingOutputError(StudyError):
    """A required output is missing or was only partially written."""


class ConvergenceWarning(UserWarning):
    """A model has no unique finite maximum, or the optimizer did not converge."""
