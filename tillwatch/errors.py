"""Exceptions caused by input data or persisted state, as opposed to cluster failures."""


class TillwatchError(Exception):
    """Base class for tillwatch errors."""


class InputError(TillwatchError):
    """An input is missing, empty or lacks required columns."""


class ClassSizeError(TillwatchError):
    """A class has too few rows for the requested split, resampling or fit."""


class ModelError(TillwatchError):
    """No usable model was found."""
