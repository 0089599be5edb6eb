"""Custom exceptions raised by jobs."""


class SchemaError(ValueError):
    """An input is missing a declared column, or the column has the wrong type."""


class SizeLimitError(ValueError):
    """Data that must stay small, such as the levels of a categorical column, exceeds its size limit."""


class SparkConfigError(RuntimeError):
    """The Spark session is missing a required configuration setting."""
