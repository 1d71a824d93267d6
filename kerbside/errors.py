"""Exceptions that jobs report to the user as plain error messages."""


class KerbsideError(Exception):
    """Base class for all Kerbside errors."""


class ConfigurationError(KerbsideError):
    """A required setting is missing or invalid for this deployment."""


class InvalidChoiceError(KerbsideError, ValueError):
    """A name, such as a metric name, is not one of the supported choices."""


class InputError(KerbsideError):
    """An input is missing, is unreadable or does not match the expected schema."""


class WriteError(KerbsideError):
    """A table write did not complete. Rerun the job to recover."""
