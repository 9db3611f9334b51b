"""Custom exceptions that callers can handle separately from Spark errors."""


class CrawlError(RuntimeError):
    """Raised when a job in strict mode encounters an unusable page or document."""


class SchemaMismatchError(ValueError):
    """Raised when incoming columns or types do not match the target table's schema."""


class UnfinishedSwapError(RuntimeError):
    """Raised when an interrupted swap has left the lake with objects from two crawls."""


class MappingError(ValueError):
    """Raised when a mapping file does not define a service and its tables in the required format."""


class DataTestError(RuntimeError):
    """Raised when data tests find failing rows in strict mode."""
