"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All stages except the
last preserve the document schema. Results are materialised as Parquet between stages, so an executor failure never
causes a completed stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from marketloom.llm.corpus import read_documents, read_labels
from marketloom.llm.jobs import PACKING_VOCABULARY, SOURCE_WEIGHTS
from marketloom.llm.mixing import mix_documents, round_robin_weights
from marketloom.llm.packing import split_into_pieces, assign_to_sequences
from marketloom.llm.pii import sanitise
from marketloom.llm.quality_rules import drop_low_quality, learn_quality_rules
from marketloom.llm.simhash import drop_near_duplicates
from marketloom.llm.tokens import Vocabulary
from marketloom.runtime import store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules (e.g. null or empty text) or the rules learned from ``labels``."""
    return drop_low_quality(docs, learn_quality_rules(docs, read_labels(spark, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Exact duplicates are removed too."""
    return drop_near_duplicates(docs)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it, and recompute ``n_chars``. No rows are dropped."""
    return sanitise(docs).withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to match its weight. Replicated rows keep their id."""
    return mix_documents(docs, round_robin_weights(SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, sequence and offset of every piece. Each copy of a replicated row is packed separately."""
    return assign_to_sequences(
        split_into_pieces(docs, Vocabulary.load(*PACKING_VOCABULARY))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii", redact_pii),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output. Empty input gives an empty result."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
