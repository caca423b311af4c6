"""Custom exceptions raised by the jobs."""


class ReconciliationError(RuntimeError):
    """A job's output does not reconcile with its input."""


class SchemaMismatchError(ValueError):
    """The data cannot be conformed to the target schema."""


class StaleVersionError(RuntimeError):
    """A write's version is older than the target table's, e.g. after a stream loses its checkpoint."""
