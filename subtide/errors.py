"""Custom exceptions raised by the library."""


class SubtideError(Exception):
    """Base class for all Subtide exceptions."""


class MissingColumnsError(SubtideError, ValueError):
    """An input is missing required columns."""

    def __init__(self, missing: list[str]):
        super().__init__(f"missing required columns: {', '.join(missing)}")
        self.missing = missing


class MalformedFileError(SubtideError):
    """A file cannot be parsed without dropping or misaligning fields. Nothing was published."""


class DataQualityError(SubtideError):
    """Rows violate an enforced data quality rule. Nothing was published."""


class AlreadyBuiltError(SubtideError):
    """A job would overwrite existing output, but overwriting is not enabled."""


class WriteConflictError(SubtideError):
    """A concurrent writer modified the same table first. Nothing was published, and the job can be retried."""


class ModelFitError(SubtideError):
    """A model could not be fitted to the data."""
