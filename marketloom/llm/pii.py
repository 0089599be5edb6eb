"""Redact PII: direct identifiers and the terms that could re-identify them. Runs entirely in the JVM.

Redacting an address is of little use if a rare name next to it remains. The information a term t carries about an
entity c is their pointwise mutual information, log p(c, t) / (p(c) p(t)). The term's *disclosure* is that value
normalised by the entity's information content, -log p(c): at 1, every document with the term mentions the entity.
Probabilities are fractions of all documents, and co-occurrence is measured per document. A term that reaches the
disclosure threshold is generalised to a prefix, or redacted entirely if the prefix also reaches it.

See Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    ceil,
    col,
    collect_set,
    concat,
    count,
    explode,
    first,
    inline,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    repeat,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from marketloom.llm.corpus import doc_id, text_or_empty
from marketloom.llm.expressions import (
    SubstringFn,
    contains_sorted,
    let,
    match_spans,
    merge_spans,
    replace_spans,
    with_fast_substring,
)
from marketloom.llm.pii_patterns import DIRECT_IDENTIFIERS, Detector, find_mentions
from marketloom.operators.common.joins import many_to_many_join, lookup_join
from marketloom.runtime import Materializer, store, temporary_tables

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_ALPHANUMERIC_PATTERN}+"


@dataclass(frozen=True)
class RedactionPolicy:
    """Redaction settings: entity detectors, the disclosure threshold, and the prefix length of generalised terms."""

    detectors: Sequence[Detector] = DIRECT_IDENTIFIERS
    max_disclosure: float = 0.9
    stem_letters: int = 3


def _document_key() -> Column:
    return struct(doc_id(), xxhash64("text").alias("text_hash")).alias("owner")


def _generalise_term(term: Column, policy: RedactionPolicy) -> Column:
    return concat(F.substring(term, 1, policy.stem_letters), lit("*"))


def _distinct_terms(text: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct lowercase terms in ``text`` and their generalised forms."""

    def append_generalised(terms: Column) -> Column:
        return concat(
            terms,
            array_distinct(
                transform(terms, lambda term: _generalise_term(term, policy))
            ),
        )

    return let(
        array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)),
        append_generalised,
    )


def _mask_mentions(text: Column, mentions: Column) -> Column:
    """Replace mentions with spaces so that their contents are not extracted as terms."""

    def mask_span(span: Column) -> Column:
        return repeat(lit(" "), span["end"] - span["start"])

    return with_fast_substring(
        text,
        lambda substring: replace_spans(
            substring, length(text), merge_spans(mentions), mask_span
        ),
    )


def _extract_entities_and_terms(
    documents: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``entities``, ``terms`` and the row count ``copies`` for each document key (``owner``) with a mention."""

    def build_record(text: Column, mentions: Column) -> Column:
        terms = _distinct_terms(_mask_mentions(text, mentions), policy).alias("terms")
        entities = array_distinct(mentions["entity"]).alias("entities")
        return when(size(mentions) > 0, array(struct(entities, terms)))

    def extract(text: Column) -> Column:
        return let(
            find_mentions(text, policy.detectors),
            lambda mentions: build_record(text, mentions),
        )

    extracted = documents.select(_document_key(), "text").select(
        "owner", inline(let(text_or_empty(), extract))
    )
    first_values = (first(name).alias(name) for name in ("entities", "terms"))
    return extracted.groupBy("owner").agg(*first_values, count("*").alias("copies"))


def _informative_entities(
    extracted: DataFrame, num_documents: int, materialize: Materializer
) -> DataFrame:
    """Return one row per ``owner`` and ``entity``, with the entity's document frequency in ``of_entity``.

    Entities that occur in every document carry no information and are dropped. Entities unique to one owner are all
    revealed by the same terms, so only one representative is kept.
    """
    doc_entities = extracted.select(
        "owner", "copies", explode("entities").alias("entity")
    )
    entity_counts = (
        doc_entities.groupBy("entity")
        .agg(F.sum("copies").alias("of_entity"))
        .filter(col("of_entity") < num_documents)
    )
    shared_entity = when(col("of_entity") > col("copies"), col("entity")).alias(
        "shared"
    )
    with_counts = lookup_join(doc_entities, materialize(entity_counts), "entity")
    return (
        with_counts.groupBy("owner", "of_entity", shared_entity)
        .agg(F.min("entity").alias("entity"))
        .drop("shared")
    )


def _rare_terms(
    documents: DataFrame,
    extracted: DataFrame,
    max_doc_freq: int,
    policy: RedactionPolicy,
    materialize: Materializer,
) -> DataFrame:
    """Return one row per ``owner`` and ``term`` whose document frequency, ``of_term``, is at most ``max_doc_freq``."""
    terms = extracted.select("owner", "copies", explode("terms").alias("term"))
    term_counts = (
        documents.select(
            explode(_distinct_terms(text_or_empty(), policy)).alias("term")
        )
        .groupBy("term")
        .agg(count("*").alias("of_term"))
        .filter(col("of_term") <= max_doc_freq)
        .join(terms.select("term").distinct(), "term", "left_semi")
    )
    return lookup_join(terms, materialize(term_counts), "term")


def _revealing_terms(documents: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the sorted hashes of the ``revealing`` terms for each ``owner``. The raw terms are not retained.

    A pair's co-occurrence count cannot exceed the entity's document frequency. Pairs that stay below the disclosure
    threshold even at that upper bound are pruned before counting, which does not affect the result.
    """
    num_documents = documents.count()
    entity_freq = col("of_entity")

    def reaches_threshold(cooccurrences: Column) -> Column:
        return (
            1
            + try_divide(
                log(cooccurrences / col("of_term")), log(num_documents / entity_freq)
            )
            >= policy.max_disclosure
        )

    with temporary_tables(documents.sparkSession) as materialize:
        extracted = materialize(_extract_entities_and_terms(documents, policy))
        entities = materialize(
            _informative_entities(extracted, num_documents, materialize)
        )
        max_doc_freq = entities.agg(
            ceil(
                F.max(
                    entity_freq
                    * (num_documents / entity_freq) ** (1 - policy.max_disclosure)
                )
            )
        ).first()[0]
        terms = materialize(
            _rare_terms(documents, extracted, max_doc_freq or 0, policy, materialize)
        )
        candidate_pairs = many_to_many_join(terms, entities, "owner").filter(
            reaches_threshold(entity_freq)
        )
        pair_counts = candidate_pairs.groupBy(
            "entity", "term", "of_entity", "of_term"
        ).agg(F.sum("copies").alias("together"))
        revealing_pairs = materialize(
            pair_counts.filter(reaches_threshold(col("together"))).select(
                "entity", "term"
            )
        )
        revealing_terms = lookup_join(
            candidate_pairs, revealing_pairs, ["entity", "term"], "left_semi"
        )
        return store(
            revealing_terms.groupBy("owner").agg(
                sort_array(collect_set(xxhash64("term"))).alias("revealing")
            )
        )


def _make_span(match: Column, kind: Column, replacement: Column) -> Column:
    bounds = match["start"].alias("start"), match["end"].alias("end")
    return struct(*bounds, kind.alias("kind"), replacement.alias("replacement"))


def _find_spans(
    text: Column, revealing_hashes: Column, policy: RedactionPolicy
) -> Column:
    def is_revealing(term: Column) -> Column:
        return let(
            xxhash64(term),
            lambda term_hash: contains_sorted(revealing_hashes, term_hash),
        )

    def make_term_span(match: Column) -> Column:
        generalised = _generalise_term(lower(match["value"]), policy)
        is_safe = (length(match["value"]) > policy.stem_letters) & ~is_revealing(
            generalised
        )
        return _make_span(
            match,
            lit(TERM_KIND),
            when(is_safe, generalised).otherwise(REDACTION_PLACEHOLDER),
        )

    def make_mention_span(mention: Column) -> Column:
        return _make_span(
            mention, mention["kind"], concat(lit("["), upper(mention["kind"]), lit("]"))
        )

    def build_spans(mentions: Column) -> Column:
        search_text = when(
            revealing_hashes.isNotNull(), _mask_mentions(text, mentions)
        ).otherwise("")
        terms = let(
            search_text, lambda masked_text: match_spans(masked_text, _TERM_PATTERN)
        )
        terms = F.filter(terms, lambda match: is_revealing(lower(match["value"])))
        spans = concat(
            transform(mentions, make_mention_span), transform(terms, make_term_span)
        )
        # The sort is stable, so mentions with the same start stay in detector order.
        return array_sort(spans, lambda left, right: left["start"] - right["start"])

    return let(find_mentions(text, policy.detectors), build_spans)


def _with_spans(documents: DataFrame, policy: RedactionPolicy) -> DataFrame:
    rows = documents.select(_document_key(), text_or_empty(), struct("*").alias("row"))
    joined = lookup_join(rows, _revealing_terms(documents, policy), "owner", "left")
    return joined.withColumn(
        "spans",
        let(col("text"), lambda text: _find_spans(text, col("revealing"), policy)),
    )


def find_pii(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` of every row, sorted by start position.

    Each span has ``start``, ``end``, ``kind`` and ``replacement``, with positions in code points. If a term reveals an
    entity in a document, all its occurrences in that document are marked. Documents with no entity mentions, including
    null or empty text, have no spans. An entity that occurs in every document carries no information, so no term
    reveals it.

    Duplicate rows count as separate documents and get the same spans. Ids may be null or duplicated. Empty input
    returns no rows.
    """
    return _with_spans(documents, policy).select("owner.doc_id", "spans")


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return every row with the spans found by :func:`find_pii` replaced in its ``text``.

    Overlapping or adjacent spans are merged and use the first span's replacement. Null text stays null.
    """

    def redact_text(spans: Column) -> Column:
        def apply_replacements(substring: SubstringFn) -> Column:
            return replace_spans(
                substring,
                length("text"),
                merge_spans(spans),
                lambda span: span["replacement"],
            )

        return when(
            size(spans) > 0, with_fast_substring(col("text"), apply_replacements)
        ).otherwise(col("row.text"))

    sanitised = col("row").withField("text", let(col("spans"), redact_text))
    return _with_spans(documents, policy).select(sanitised.alias("row")).select("row.*")
