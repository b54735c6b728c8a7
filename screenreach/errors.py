"""User-facing exceptions whose messages contain enough detail to fix the problem."""


class OutreachError(Exception):
    """Base class for all exceptions that the library raises explicitly."""


class InputError(OutreachError):
    """An input is missing, lacks a required column, or contains a malformed file."""


class SetupError(OutreachError):
    """The Spark session or storage is misconfigured."""


class ModelError(OutreachError):
    """A model cannot be fitted to the training data, or does not match its features."""


class ReconciliationError(OutreachError):
    """The output lists do not reconcile with the invitation list."""
