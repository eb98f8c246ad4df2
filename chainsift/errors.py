"""Exceptions raised by chainsift."""


class SetupError(Exception):
    """Raised when a setting, table or model required to start a job is missing or invalid."""
