"""Detect direct identifiers with regular expressions, using only built-in Spark functions.

The patterns use possessive quantifiers and only start matching at the beginning of a character run. They find the same
matches as the naive patterns, but in linear time and without recursion, even on a million consecutive digits or letters.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marketloom.llm.expressions import let, match_spans

_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one ``kind`` of protected entity.

    Matches of ``pattern`` that fail ``is_valid`` are dropped without retrying a shorter match. ``identity`` normalises
    a match, and matches with the same normalised value refer to the same entity. ``clue`` is a substring prefilter:
    texts that do not contain it are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower
    clue: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def to_luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_number(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), to_luhn_value),
            lit(0),
            lambda acc, x: acc + x,
        )
        return length(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid_number)


DIRECT_IDENTIFIERS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Detector("card", r"[0-9](?:[ -]?+[0-9])++", _is_card_number, _extract_digits),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits, clue="+"),
)


def make_name_detector(kind: str, names: Iterable[str]) -> Detector:
    """Build a case-insensitive, whole-word detector for the given names, e.g. of people or medical conditions."""
    alternation = (
        "|".join(map(re.escape, sorted(filter(None, names), key=len, reverse=True)))
        or "(?!)"
    )
    return Detector(
        kind, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    )


def _detect_mentions(text: Column, detector: Detector, order: int) -> Column:
    def to_mention(match: Column) -> Column:
        return struct(
            match["start"].alias("start"),
            lit(order).alias("order"),
            match["end"].alias("end"),
            lit(detector.kind).alias("kind"),
            xxhash64(lit(detector.kind), detector.identity(match["value"])).alias(
                "entity"
            ),
        )

    search_text = when(text.contains(detector.clue), text).otherwise("")
    valid_matches = F.filter(
        match_spans(search_text, detector.pattern),
        lambda match: detector.is_valid(match["value"]),
    )
    return transform(valid_matches, to_mention)


def find_mentions(
    text: Column, detectors: Sequence[Detector] = DIRECT_IDENTIFIERS
) -> Column:
    """Return spans with ``kind`` and an ``entity`` hash, sorted by start and then by detector order.

    Spans of different kinds may overlap.
    """
    return sort_array(
        concat(
            *(
                _detect_mentions(text, detector, order)
                for order, detector in enumerate(detectors)
            )
        )
    )
