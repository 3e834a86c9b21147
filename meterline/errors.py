"""Exceptions raised explicitly by jobs, as opposed to those raised by Spark."""


class MeterlineError(Exception):
    """Base class of every error raised by this package."""


class InputError(MeterlineError):
    """An input is missing or invalid."""


class OutputError(MeterlineError):
    """An output table is missing or fails validation."""


class OutputBusyError(MeterlineError):
    """Another run is writing to the same output path."""


class SettingsError(MeterlineError):
    """The Spark session is missing a required setting."""


class ConvergenceError(MeterlineError):
    """An iterative job failed to converge."""
