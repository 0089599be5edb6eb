"""Score documents by perplexity under a language model trained on trusted text.

The model is never broadcast. Each document's words and trigrams are shuffled to the shards that hold their counts.
Each queried shard returns one partial sum per document, so there are at most two partial sums per word. Documents are
keyed by ``owner``, a hash of their id and text.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marketloom.llm.arrays import run_bounds, slice_batches
from marketloom.llm.corpus import doc_id, text_or_empty
from marketloom.llm.kneser_ney import (
    NUM_PASSES,
    SHARD_TEXT_BYTES,
    SmoothingParams,
    TrigramModel,
    TrigramShard,
    WordShard,
)
from marketloom.llm.ngram_blocks import (
    BLOCKS_SCHEMA,
    BlockCodec,
    group_by_shard,
    rows_of,
    shards_per_pass,
    assign_shards,
)
from marketloom.llm.short_ids import ShortIds
from marketloom.operators.common.joins import lookup_join, union_all
from marketloom.operators.common.ordering import exact_quantiles
from marketloom.runtime import (
    collect_bounded,
    create_local_dataframe,
    store,
    compute_task_count,
    temporary_tables,
)

KEEP_FRACTION = 0.9
LOOKUPS_PER_TASK = 8_000_000

Shard = WordShard | TrigramShard

_MIN_LOOKUPS = 1_000_000
# Approximate size of a trigram request relative to a word request.
_WORDS_PER_TRIGRAM = 4
_REQUESTS_SCHEMA = f"{BLOCKS_SCHEMA}, owners binary"
_ROUTES_SCHEMA = "shard int, first_task int, tasks int"
_SUMS_SCHEMA = "owner long, log_probability double, lookups long"
_SUM_DTYPE = np.dtype(
    [("owner", np.int64), ("log_probability", np.float64), ("lookups", np.int64)]
)


def filter_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents whose minimum ``quality`` label is 1 and that are never labelled ``toxic``."""
    doc_labels = labels.groupBy(doc_id()).agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    trusted_ids = doc_labels.filter(
        (col("quality") == 1) & (zeroifnull("toxic") == 0)
    ).select("doc_id")
    return lookup_join(
        documents.select(doc_id(), "text"), store(trusted_ids), "doc_id", "left_semi"
    )


def _iter_lookups(
    batches: Iterator[pa.RecordBatch], kind: type[Shard], ids: ShortIds
) -> Iterator[tuple]:
    """For each batch slice, yield its ``owner`` values and the row index and model key of every word."""
    for batch in slice_batches(batches, "text", SHARD_TEXT_BYTES):
        row_indices, *words = ids.trigrams(batch["text"])
        yield batch["owner"].to_numpy(), row_indices, kind.key(*words)


def _count_shard_lookups(
    texts: DataFrame, shard_counts: dict[type[Shard], int], ids: ShortIds
) -> list[list[int]]:
    """Return the number of lookups per shard for each shard type. Shards with no lookups default to 1."""
    max_shards = max(shard_counts.values())

    def count_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SHARD_TEXT_BYTES):
            _, *words = ids.trigrams(batch["text"])
            assignments = (
                assign_shards(*kind.key(*words)[:2], shard_counts[kind])
                for kind in shard_counts
            )
            load = np.concatenate(
                [
                    np.bincount(shard_ids, minlength=max_shards)
                    for shard_ids in assignments
                ]
            )
            yield pa.record_batch(
                {"shard": np.flatnonzero(load), "load": load[load > 0]}
            )

    loads = (
        texts.mapInArrow(count_lookups, "shard long, load long")
        .groupBy("shard")
        .sum("load")
    )
    load_by_shard = dict(
        collect_bounded(loads, len(shard_counts) * max_shards, "shards")
    )
    return [
        [load_by_shard.get(i * max_shards + shard, 1) for shard in range(max_shards)]
        for i in range(len(shard_counts))
    ]


def _build_requests(
    batches: Iterator[pa.RecordBatch],
    kind: type[Shard],
    ids: ShortIds,
    shards: int,
    wanted: range,
) -> Iterator[pa.RecordBatch]:
    """Yield request blocks for the ``wanted`` shards. Each block's values are indices into its ``owners`` array."""
    codec = BlockCodec()
    for owners, row_indices, keys in _iter_lookups(batches, kind, ids):
        requests = []
        for shard, positions in group_by_shard(
            assign_shards(*keys[:2], shards), wanted
        ):
            request_rows = row_indices.take(positions)
            bounds = run_bounds(request_rows)
            owner_indices = np.repeat(
                np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds)
            )
            block = codec.spelled_block(
                shard, *kind.spell(keys, positions), owner_indices
            )
            requests.append(
                block | {"owners": owners[request_rows[bounds[:-1]]].tobytes()}
            )
        if requests:
            yield pa.RecordBatch.from_pylist(requests)


def _sum_by_owner(partial_sums: list[np.ndarray]) -> np.ndarray:
    sums = np.concatenate([np.zeros(0, _SUM_DTYPE), *partial_sums])
    owners, owner_indices = np.unique(sums["owner"], return_inverse=True)
    return np.rec.fromarrays(
        [
            owners,
            *(np.bincount(owner_indices, sums[name]) for name in _SUM_DTYPE.names[1:]),
        ],
        _SUM_DTYPE,
    )


def _serve_requests(
    batches: Iterator[pa.RecordBatch],
    kind: type[Shard],
    smoothing: SmoothingParams,
    adders: int,
) -> Iterator[pa.RecordBatch]:
    """Score lookup requests against one model shard and yield partial sums per ``owner``.

    The partition must contain the shard's model blocks, if any, followed by the requests. The sums are emitted as one
    block per reducer task, where ``adders`` is the number of reducers.
    """
    codec = BlockCodec()
    model_blocks = []
    shard = None
    partial_sums = []
    for block in rows_of(batches):
        if block["owners"] is None:
            model_blocks.append(block)
            continue
        if model_blocks:
            shard = kind(smoothing, *model_blocks)
            model_blocks = []
        owner_indices = codec.unpack(block["values"], np.int32)
        weights = (
            shard.log_weights(*codec.spelled_keys(block))
            if shard
            else np.zeros(len(owner_indices))
        )
        owners = np.frombuffer(block["owners"], np.int64)
        sums = np.bincount(owner_indices, weights)
        partial_sums.append(
            np.rec.fromarrays([owners, sums, np.bincount(owner_indices)], _SUM_DTYPE)
        )
    totals = _sum_by_owner(partial_sums)
    for reducer_id, positions in group_by_shard(
        assign_shards(0, totals["owner"], adders), range(adders)
    ):
        yield pa.record_batch(
            {"adder": np.int32([reducer_id]), "sums": [totals[positions].tobytes()]}
        )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = _sum_by_owner(
        [np.frombuffer(block["sums"], _SUM_DTYPE) for block in rows_of(batches)]
    )
    yield pa.record_batch({name: totals[name].copy() for name in _SUM_DTYPE.names})


def _run_scoring_pass(
    texts: DataFrame,
    model: TrigramModel,
    kind: type[Shard],
    wanted: range,
    loads: list[int],
    lookups_per_task: int,
) -> DataFrame:
    """Compute partial sums per ``owner`` over the ``wanted`` shards, allocating tasks in proportion to shard load."""
    spark = texts.sparkSession
    first_task = col("first_task")
    shard_tasks = col("tasks")
    pass_loads = [loads[shard] for shard in wanted]
    adders = compute_task_count(spark, sum(pass_loads), _MIN_LOOKUPS, lookups_per_task)
    task_counts = [math.ceil(adders * load / sum(pass_loads)) for load in pass_loads]
    routes = broadcast(
        create_local_dataframe(
            spark,
            zip(wanted, accumulate(task_counts, initial=0), task_counts),
            _ROUTES_SCHEMA,
        )
    )
    blocks, shards = (
        (model.words, model.word_shards)
        if kind is WordShard
        else (model.trigrams, model.shards)
    )
    model_blocks = blocks.filter(col("shard").between(wanted[0], wanted[-1])).join(
        routes, "shard"
    )
    model_blocks = model_blocks.withColumn(
        "task", explode(sequence(first_task, first_task + shard_tasks - 1))
    )
    requests = texts.mapInArrow(
        partial(
            _build_requests, kind=kind, ids=model.ids, shards=shards, wanted=wanted
        ),
        _REQUESTS_SCHEMA,
    )
    requests = requests.join(routes, "shard").withColumn(
        "task", first_task + spark_partition_id() % shard_tasks
    )
    return (
        model_blocks.unionByName(requests, allowMissingColumns=True)
        .repartitionById(sum(task_counts), "task")
        .sortWithinPartitions(col("part").asc_nulls_last())
        .mapInArrow(
            partial(
                _serve_requests, kind=kind, smoothing=model.smoothing, adders=adders
            ),
            "adder int, sums binary",
        )
        .repartitionById(adders, "adder")
        .mapInArrow(_merge_partial_sums, _SUMS_SCHEMA)
    )


def _partial_sums(
    texts: DataFrame, model: TrigramModel, passes: int, lookups_per_task: int
) -> Iterator[DataFrame]:
    """Yield the partial sums of each pass, first over the word shards and then over the trigram shards."""
    pass_counts = {
        WordShard: math.ceil(passes / _WORDS_PER_TRIGRAM),
        TrigramShard: passes,
    }
    shard_counts = {WordShard: model.word_shards, TrigramShard: model.shards}
    for kind, loads in zip(
        shard_counts, _count_shard_lookups(texts, shard_counts, model.ids)
    ):
        for wanted in shards_per_pass(shard_counts[kind], pass_counts[kind]):
            yield _run_scoring_pass(texts, model, kind, wanted, loads, lookups_per_task)


def compute_perplexities(
    documents: DataFrame,
    model: TrigramModel,
    passes: int = NUM_PASSES,
    lookups_per_task: int = LOOKUPS_PER_TASK,
) -> DataFrame:
    """Return a materialized DataFrame of ``doc_id``, ``lang``, ``n_words`` and ``perplexity`` for every row.

    Perplexity is per word, including the end token, and is null if the text is null or has no words. Duplicate rows
    and rows with null or duplicate ids are scored independently. Empty input returns no rows.

    Shards are queried in ``passes`` to limit scratch space, and a shard with more than ``lookups_per_task`` lookups is
    replicated across tasks. Neither setting affects the result.
    """
    rows = documents.select(doc_id(), "lang", text_or_empty()).withColumn(
        "owner", xxhash64("doc_id", "text")
    )
    with temporary_tables(documents.sparkSession) as materialize:
        pass_sums = _partial_sums(
            rows.select("owner", "text"), model, passes, lookups_per_task
        )
        sums = (
            union_all(map(materialize, pass_sums))
            .groupBy("owner")
            .agg(*(F.sum(name).alias(name) for name in _SUM_DTYPE.names[1:]))
        )
        rows = materialize(rows.drop("text"))
        # Each copy of a row queries both shard types once per word, plus once each for the start and end tokens.
        n_words = (col("lookups") / col("count") / 2).cast("long") - 2
        mean_log_weight = col("log_probability") / col("count") / (n_words + 1)
        cross_entropy = F.round(-mean_log_weight - math.log(model.smoothing.unknown), 8)
        scores = sums.join(rows.groupBy("owner").count(), "owner").select(
            "owner",
            n_words.alias("n_words"),
            when(n_words > 0, exp(cross_entropy)).alias("perplexity"),
        )
        return store(lookup_join(rows, materialize(scores), "owner").drop("owner"))


def apply_perplexity_threshold(
    scores: DataFrame, keep_fraction: float = KEEP_FRACTION
) -> DataFrame:
    """Add ``threshold``, the exact ``keep_fraction`` quantile of ``perplexity`` per ``lang``, and a ``kept`` flag.

    Model fit varies by language, so each language, including null, gets its own threshold. Rows at or below the
    threshold are kept. Rows with a null perplexity are not kept and do not affect the threshold.
    """
    language = struct("lang").alias("language")
    non_null_scores = scores.filter(col("perplexity").isNotNull())
    thresholds = exact_quantiles(
        non_null_scores, "perplexity", {"threshold": keep_fraction}, by=["lang"]
    )
    rows = scores.select(language, struct("*").alias("row"))
    is_kept = coalesce(col("row.perplexity") <= col("threshold"), lit(False))
    return (
        lookup_join(
            rows, store(thresholds.select(language, "threshold")), "language", "left"
        )
        .select(
            col("row")
            .withField("threshold", col("threshold"))
            .withField("kept", is_kept)
            .alias("row")
        )
        .select("row.*")
    )
