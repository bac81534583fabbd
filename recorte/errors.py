"""Exceptions and warnings raised by the jobs."""


class RecorteError(Exception):
    """Base error for a job that rejects its input or fails a validation check."""


class SettingsError(RecorteError, ValueError):
    """The municipality list or a setting is invalid, so no job can start."""


class SourceError(RecorteError, ValueError):
    """A source is missing data that a job requires."""


class EmptySelectionError(RecorteError, RuntimeError):
    """The period bounds exclude all of a dataset's periods."""


class EmptySnapshotError(RecorteError, RuntimeError):
    """A registry snapshot has no rows for any municipality in the cohort."""


class CoverageError(RecorteError, RuntimeError):
    """Strict coverage failed: the `missing` municipalities have no records (in `periodo` and `lote`, if set)."""

    def __init__(
        self,
        source_name: str,
        missing: list[str],
        periodo: str | None = None,
        lote: int | None = None,
    ):
        super().__init__(f"{source_name} has no record of {', '.join(missing)}.")
        self.missing = missing
        self.periodo = periodo
        self.lote = lote


class CoverageWarning(RuntimeWarning):
    """A municipality has no records in a period. The extract continues."""


class BatchMismatchWarning(RuntimeWarning):
    """An imported cell contains municipalities outside its batch, so it was written with another municipality list."""


class StoreError(RecorteError, RuntimeError):
    """A store or a stored table is in an invalid state."""
