"""Column expressions for splitting, parsing and cleaning text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_lines(content: Column | str) -> Column:
    """Split text into lines on LF or CRLF."""
    return split(content, r"\r?\n")


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return regexp_replace(text, r"(?U)^\s+|(?<!\s)\s+\z", "")


def parse_finite_number(text: Column) -> Column:
    """Parse a decimal number as a double. Return null for ``nan``, ``inf`` and non-numeric text."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(value) < float("inf")), value)


def humanise_name(name: Column | str) -> Column:
    """Split an identifier such as ``gender_Male`` or ``WebVisitsMonth`` into words for display."""
    return regexp_replace(name, r"_|(?<=[a-z])(?=[A-Z])", " ")


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host: the text between the first ``://`` and any path, query or fragment."""
    return nullif(lower(regexp_extract(url, r"://([^/?#]*)", 1)), lit(""))
