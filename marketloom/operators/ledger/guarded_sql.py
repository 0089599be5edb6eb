"""Run user-supplied SQL in read-only mode.

Checking the first keyword is not enough: ``WITH q AS (...) INSERT ...`` starts like a read. Spark's own
parser is used instead to verify that the SQL is only a query. This guards against accidental writes;
access control is still the responsibility of the cluster's permissions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

# Plan nodes that invoke external scripts or Java methods, which can have arbitrary side effects.
_EXTERNAL_CODE_MARKERS = (
    '"class":"org.apache.spark.sql.catalyst.plans.logical.ScriptTransformation"',
    '"class":"org.apache.spark.sql.catalyst.expressions.CallMethodViaReflection"',
)


class WriteRefusedError(PermissionError):
    """Raised when a statement is not a read-only query."""


@dataclass(frozen=True)
class QueryOutcome:
    """``status`` is ``ok``, ``refused``, ``error`` or ``empty``; ``row_count`` is set when it is ``ok``."""

    status: str
    row_count: int | None
    message: str


def _candidate_statement_ends(sql: str) -> list[int]:
    """Return possible statement end offsets in descending order: the end of the string, then each semicolon."""
    return [
        len(sql),
        *(index for index in reversed(range(len(sql))) if sql[index] == ";"),
    ]


def _can_parse(parse: Callable[[str], object], sql: str) -> bool:
    try:
        parse(sql)
    except ParseException:
        return False
    return True


def _contains_non_query(parser, sql: str) -> bool:
    """Return whether the parseable prefix of ``sql`` contains a statement that is not a query."""
    while end := next(
        (
            end
            for end in _candidate_statement_ends(sql)
            if _can_parse(parser.parsePlan, sql[:end])
        ),
        0,
    ):
        statement, sql = sql[:end], sql[end + 1 :]
        if not any(
            _can_parse(parser.parseQuery, statement[:query_end])
            for query_end in _candidate_statement_ends(statement)
        ):
            return True
    return False


def read_only_query(spark: SparkSession, sql: str) -> DataFrame:
    """Return a lazy DataFrame for one query. Any other statement raises :class:`WriteRefusedError` before execution."""
    if _contains_non_query(
        parser := spark._jsparkSession.sessionState().sqlParser(), sql
    ):
        raise WriteRefusedError("only queries may run in read-only mode")
    parser.parsePlan(sql)
    result = spark.sql(sql)
    plan_json = result._jdf.queryExecution().analyzed().toJSON()
    if any(marker in plan_json for marker in _EXTERNAL_CODE_MARKERS):
        raise WriteRefusedError(
            "a query may not call programs or Java methods in read-only mode"
        )
    return result


def run_read_only(spark: SparkSession, sql: str) -> QueryOutcome:
    """Run SQL and return the outcome instead of raising. Results are fully evaluated and discarded via the noop sink."""
    if not sql.replace(";", "").strip():
        return QueryOutcome("empty", None, "Nothing to run.")
    try:
        observation = Observation()
        result = read_only_query(spark, sql).observe(
            observation, count("*").alias("rows")
        )
        result.write.save(format="noop", mode="append")
        row_count = observation.get["rows"]
    except WriteRefusedError as error:
        return QueryOutcome("refused", None, f"Refused: {error}.")
    except (PySparkException, Py4JJavaError) as error:
        return QueryOutcome(
            "error", None, f"Error: {str(error).strip().splitlines()[0]}"
        )
    return QueryOutcome("ok", row_count, f"{row_count} rows.")
