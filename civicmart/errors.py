"""Exception types that callers can handle separately."""


class CivicmartError(Exception):
    """Base class for all errors explicitly raised by the library."""


class ConfigurationError(CivicmartError):
    """The session configuration or an option prevents the job from running safely."""


class NoCommittedWriteError(CivicmartError):
    """A table, export or model was read before any write to it was committed."""

    def __init__(self, location: str) -> None:
        super().__init__(f"No write to {location} has finished.")


class NoPublishedYearError(CivicmartError):
    """A source returned no data for any of the requested years."""


class KeyViolationError(CivicmartError):
    """A batch was rejected because a key is missing, duplicated or already stored."""
