"""Filter documents with interpretable rules over text statistics: two fixed base rules plus learned rules.

Runs entirely in the JVM. All statistics are computed per row, so applying the rules requires no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from marketloom.functions.numeric import deterministic_uniform
from marketloom.llm.corpus import WORD_PATTERN, doc_id, text_or_empty, words
from marketloom.llm.decision_list import (
    DecisionList,
    RuleConstraints,
    learn_decision_list,
)
from marketloom.llm.expressions import let
from marketloom.operators.common.joins import lookup_join
from marketloom.operators.common.sampling import DEFAULT_SEED
from marketloom.runtime import temporary_tables

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Features for rule learning, in addition to the word count, as (numerator, denominator) statistics.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}

_CHARACTER_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_marks": "[.,;:!?]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
}

# Captures the trigram starting at each word. Expects words joined by single spaces.
_TRIGRAM_PATTERN = r"\G(?=([^ ]++ [^ ]++ [^ ]++))[^ ]++ "


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["run"].isin(
                get(sorted_trigrams, index - 1)["run"],
                get(sorted_trigrams, index + 1)["run"],
            )

        positions = transform(
            F.filter(sorted_trigrams, is_duplicate),
            lambda entry: sequence(entry["first"], entry["first"] + 2),
        )
        return size(array_distinct(flatten(positions)))

    def count_repeats(trigrams: Column) -> Column:
        indexed = arrays_zip(trigrams, sequence(lit(1), size(trigrams))).cast(
            "array<struct<run: string, first: int>>"
        )
        return when(
            size(array_distinct(trigrams)) < size(trigrams),
            let(sort_array(indexed), count_covered_words),
        ).otherwise(0)

    return let(
        regexp_extract_all(array_join(tokens, " "), lit(_TRIGRAM_PATTERN), 1),
        count_repeats,
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for non-null text. Lines are split on line feeds and count only if they have a word."""

    def build_counts(tokens: Column, lines: Column, remaining_chars: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(array_join(tokens, "")),
            **{
                name: size(regexp_extract_all(remaining_chars, lit(pattern), 0))
                for name, pattern in _CHARACTER_PATTERNS.items()
            },
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def compute_statistics(full_text: Column) -> Column:
        lines = F.filter(split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        # Strip lowercase ASCII letters and spaces first, leaving few characters for the patterns to scan.
        parts = array(
            words(full_text), lines, array(regexp_replace(full_text, "[a-z ]+", ""))
        )
        return let(
            parts,
            lambda bound_parts: build_counts(
                bound_parts[0], bound_parts[1], bound_parts[2][0]
            ),
        )

    return let(text, compute_statistics)


def _build_features(statistics: Column) -> Column:
    ratios = (
        (statistics[numerator] / greatest(statistics[denominator], lit(1))).alias(name)
        for name, (numerator, denominator) in RATIOS.items()
    )
    return struct(statistics["n_words"].alias("n_words"), *ratios)


def _fails_base_rules(statistics: Column) -> Column:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    constraints: RuleConstraints = RuleConstraints(),
    seed: int = DEFAULT_SEED,
) -> DecisionList:
    """Learn rules that flag low-quality documents, training on all labelled documents that pass the base rules.

    ``labels`` has ``doc_id`` and ``quality``, where 0 means low quality. Labels with a null id or quality are ignored,
    and the minimum is used if a document has several. Duplicate texts land on the same side of the grow/prune split.
    No rules are learned unless both classes are present.
    """

    def build_example(statistics: Column) -> Column:
        return when(~_fails_base_rules(statistics), array(_build_features(statistics)))

    doc_labels = (
        labels.groupBy(doc_id())
        .agg((F.min("quality") == 0).alias("is_positive"))
        .dropna()
    )
    with temporary_tables(documents.sparkSession) as materialize:
        labelled = lookup_join(
            documents.select(doc_id(), text_or_empty()),
            materialize(doc_labels),
            "doc_id",
        )
        features = explode(let(text_statistics(col("text")), build_example)).alias(
            "features"
        )
        examples = labelled.select(
            features, "is_positive", deterministic_uniform(seed, "text").alias("draw")
        )
        return learn_decision_list(materialize(examples), constraints)


def _evaluate_rules(rules: DecisionList) -> Column:
    def classify(statistics: Column) -> Column:
        base_failed = _fails_base_rules(statistics)
        rule = let(_build_features(statistics), rules.first_match)
        is_kept = ~base_failed & rule.isNull()
        return (
            statistics.withField("base_failed", base_failed)
            .withField("kept", is_kept)
            .withField("rule", rule)
        )

    return let(text_statistics(text_or_empty()), classify)


def classify_documents(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and the first matching learned ``rule`` per row.

    A document fails the base rules if it has fewer than 50 words or more than half of its words are in repeated
    trigrams. Null or empty text has all-zero counts and also fails. Rows are classified independently, regardless of
    id. Empty input returns no rows.
    """
    return documents.select(doc_id(), inline(array(_evaluate_rules(rules))))


def drop_low_quality(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that :func:`classify_documents` marks as ``kept``, with all their original columns."""
    return documents.filter(_evaluate_rules(rules)["kept"])
