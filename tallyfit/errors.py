"""Exceptions raised by jobs for problems with their data or stored state."""


class TallyfitError(Exception):
    """Base class for all tallyfit exceptions."""


class MalformedLineError(TallyfitError):
    """A line could not be parsed in strict mode."""


class ListTooShortError(TallyfitError):
    """A list has too few entries for a strict operation."""


class NoDataError(TallyfitError):
    """Fitting or scoring was attempted on an empty dataset."""


class DivergenceError(TallyfitError):
    """The training loss became NaN or infinite."""


class ConvergenceError(TallyfitError):
    """An iterative fit reached its iteration limit without converging."""


class DegenerateFitError(TallyfitError):
    """The weights are underdetermined, or there is no residual variance for inference."""


class StoredStateError(TallyfitError):
    """Stored state is missing, belongs to another job, or was changed by another writer."""
