"""Exceptions raised by warehouse jobs."""


class WarehouseError(Exception):
    """Base class for this library's exceptions."""


class SchemaMismatchError(WarehouseError):
    """Rows or files do not match the schema of the target table."""


class TooManyPartitionsError(WarehouseError):
    """A write would touch more partitions than allowed."""


class EmptySourceError(WarehouseError):
    """A job's input is missing or has no rows."""


class DataValidationError(WarehouseError):
    """Stored data does not match the expected result."""
