"""Exceptions that fail an entire job. Feed-level and row-level problems are reported as data instead."""

from collections.abc import Sequence


class WattledgerError(Exception):
    """Base class for all errors raised by this package."""


class MissingTableError(WattledgerError):
    """A required input table does not exist."""


class ModelNotBuiltError(MissingTableError):
    """One of the three model tables is missing, so a refresh must run first."""


class MissingColumnsError(WattledgerError):
    """A table is missing required columns, all of which are listed in ``columns``."""

    def __init__(self, table: str, columns: Sequence[str]) -> None:
        super().__init__(f"{table} lacks required columns: {', '.join(columns)}")
        self.columns = tuple(columns)


class BadRequestError(WattledgerError, ValueError):
    """A view request has an invalid or out-of-range parameter."""


class BadSortError(BadRequestError):
    """The requested sort column does not exist in the view."""


class NoSharedFolderError(WattledgerError):
    """The session runs on a cluster, but no shared directory accessible to all executors is configured."""
