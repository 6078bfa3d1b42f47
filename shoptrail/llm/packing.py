"""Pack documents into training sequences while preserving the target source proportions."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    asc_nulls_last,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    rpad,
    sort_array,
    struct,
    to_json,
    when,
)

from shoptrail.llm.frames import (
    array_literal,
    add_running_totals,
    checkpoint_to_storage,
)
from shoptrail.llm.round_robin import DeficitRoundRobin
from shoptrail.llm.tokens import (
    TextEncoder,
    Vocabulary,
    to_binary_array,
    to_offsets_and_bytes,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.workspace import materialize_with_metrics, get_shuffle_partitions

PIECE_SCHEMA = (
    "doc_id long, source string, doc_tokens long, place long,"
    " start long, length long, sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class PackSettings:
    """Settings for the sequence ``length``, the end-of-document token id, and scheduling.

    ``min_run`` is the minimum number of tokens needed to schedule a source in a sequence. The
    ``max_queues`` largest sources each get a dedicated queue. The rest share one queue with their
    combined weight, in which whole documents are interleaved by source weight. A task schedules
    ``windows_per_task`` sequences at a time.
    """

    length: int = 2048
    end_id: int = 1
    min_run: int = 32
    max_queues: int = 1024
    windows_per_task: int = 2048


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    weights: Mapping[str | None, float] | None = None,
    order: Column | None = None,
    settings: PackSettings = PackSettings(),
) -> DataFrame:
    """Split all documents into pieces that fill the sequences; only the last may be partial.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, as
    little-endian uint32 ``ids``, and is placed at ``offset`` in ``sequence_id``. Until exhausted,
    sources fill each sequence in proportion to their positive ``weights``, which default to their
    share of the corpus. A source missing from ``weights`` gets the minimum weight provided. Each
    source's documents are queued by ``order``, or in input order by default.

    A null or empty text encodes to just the end id, and a null source is a regular source. Duplicate
    rows are packed separately and distinguished by their queue position, ``place``. Other columns
    are ignored. ``tokenizer_path`` is read on the driver.
    """
    if weights is not None and min(weights.values(), default=0) <= 0:
        raise ValueError("Weights must be positive, as every document is packed")
    vocabulary = Vocabulary.load(tokenizer_path, settings.end_id)
    encoded = checkpoint_to_storage(_encode(docs, order, vocabulary), "token_ids")
    id_dtype = vocabulary.id_type

    source_sizes = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    top_sources = dict(
        source_sizes.orderBy(desc("tokens"), "source")
        .limit(settings.max_queues)
        .collect()
    )
    source_array = array_literal(
        [{"source": source} for source in top_sources], "struct<source: string>"
    )
    queue_id = nullif(array_position(source_array, struct("source")), lit(0))
    doc_metadata = encoded.select(
        "row", "doc_id", "source", "doc_tokens", "turn", queue_id.alias("queue")
    )
    sort_cols = ["turn", "doc_id"]
    shared_weight = None
    if len(top_sources) == settings.max_queues:
        shared_queue, shared_weight = _interleave_sources(
            doc_metadata.filter("queue IS NULL"), weights
        )
        doc_metadata = doc_metadata.filter("queue IS NOT NULL").unionByName(
            shared_queue, allowMissingColumns=True
        )
        sort_cols = ["due", *sort_cols]
    queued_docs, totals = add_running_totals(
        doc_metadata.drop("source"),
        [asc_nulls_last("queue"), *sort_cols],
        doc_start=col("doc_tokens"),
        place=lit(1),
    )

    queue_lengths = list(top_sources.values())
    if shared_tokens := totals["doc_start"] - sum(queue_lengths):
        queue_lengths.append(shared_tokens)
    queue_weights = queue_lengths
    if weights:
        min_weight = min(weights.values())
        dedicated_weights = [weights.get(source, min_weight) for source in top_sources]
        queue_weights = [*dedicated_weights, shared_weight][: len(queue_lengths)]
    runs = _schedule_token_runs(
        docs.sparkSession, queue_lengths, queue_weights, settings
    )
    return (
        encoded.join(
            _join_documents_to_runs(queued_docs, runs, settings.length).hint("merge"),
            "row",
        )
        .select("doc_id", "source", "doc_tokens", "place", "cuts", "ids")
        .mapInArrow(
            lambda batches: (_build_piece_batch(batch, id_dtype) for batch in batches),
            PIECE_SCHEMA,
        )
    )


def assemble_sequences(
    pieces: DataFrame, length: int = PackSettings.length, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``ids``, ``n_tokens`` and piece ``offsets``.

    A short sequence is padded to ``length``, unless its own length is a power of two.
    """
    num_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(num_tokens) == 1, num_tokens).otherwise(length).cast("int")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            rpad(
                concatenated_ids, padded_length * 4, lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            "n_tokens",
            col("pieces.offset").alias("offsets"),
        )
    )


def _encode(docs: DataFrame, order: Column | None, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, adding a unique id (``row``) and a queue sort key (``turn``)."""
    # Broadcast variables do not ship class definitions, so send plain values only.
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(Vocabulary(**vocabulary_broadcast.value))
        for batch in batches:
            for row_slice, ids in encoder.encode(batch["text"]):
                yield batch[row_slice].drop_columns("text").append_column("ids", ids)

    row_id = monotonically_increasing_id()
    texts = docs.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        row_id.alias("row"),
        (row_id if order is None else order).alias("turn"),
        "text",
    )
    schema = texts.drop("text").withColumn("ids", lit(None).cast("binary")).schema
    return texts.mapInArrow(encode, schema).withColumn(
        "doc_tokens", expr(f"length(ids) div {vocabulary.id_type.itemsize}")
    )


def _interleave_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | None
) -> tuple[DataFrame, float | None]:
    """Return a queue's documents with a virtual time (``due``), and their sources' total weight.

    The virtual time is the document's midpoint in its source's tokens, divided by the source weight.
    """
    keyed_docs = docs.withColumn("key", to_json(struct("source")))
    doc_offsets, _ = add_running_totals(
        keyed_docs, ["key", "turn", "doc_id"], before=col("doc_tokens")
    )
    sources = doc_offsets.groupBy("key").agg(
        F.min("before").alias("origin"),
        count("*").alias("docs"),
        F.sum("doc_tokens").alias("rate"),
    )
    if weights:
        source_weights = docs.sparkSession.createDataFrame(
            [(source, float(weight)) for source, weight in weights.items()],
            "source string, rate double",
        ).select(to_json(struct("source")).alias("key"), "rate")
        min_weight = float(min(weights.values()))
        sources = (
            sources.drop("rate")
            .join(source_weights, "key", "left")
            .fillna({"rate": min_weight})
        )
    sources, totals = materialize_with_metrics(sources, rate=F.sum("rate"))
    virtual_time = expr("(before - origin + doc_tokens / 2) / rate").alias("due")
    scheduled_docs = lookup_join(doc_offsets, sources, "key", weight="docs").select(
        *docs.columns, virtual_time
    )
    return scheduled_docs, totals["rate"]


def _schedule_token_runs(
    spark: SparkSession,
    queue_lengths: list[int],
    weights: list[float],
    settings: PackSettings,
) -> DataFrame:
    """Schedule the token runs for each sequence; ``run_start`` indexes the concatenated queues."""
    scheduler = DeficitRoundRobin(
        queue_lengths, weights, settings.length, settings.min_run
    )
    queue_starts = np.cumsum([0, *queue_lengths[:-1]])
    step = settings.windows_per_task

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_window in (
            window for batch in batches for window in batch["id"].to_pylist()
        ):
            allocations = np.array(
                list(scheduler.run(first_window, first_window + step))
            )
            starts = (
                queue_starts
                + scheduler.state_before(first_window)[0]
                + allocations.cumsum(axis=0)
                - allocations
            )
            run_indices = np.nonzero(allocations)
            columns = {
                "run_start": starts[run_indices],
                "run_tokens": allocations[run_indices],
                "sequence_id": first_window + run_indices[0],
                "run_offset": (allocations.cumsum(axis=1) - allocations)[run_indices],
            }
            yield pa.record_batch(columns)

    num_partitions = min(get_shuffle_partitions(spark), scheduler.windows // step + 1)
    return spark.range(0, scheduler.windows, step, num_partitions).mapInArrow(
        generate_runs,
        "run_start long, run_tokens long, sequence_id long, run_offset long",
    )


def _join_documents_to_runs(
    queued_docs: DataFrame, runs: DataFrame, bin_size: int
) -> DataFrame:
    """Find each document's overlaps with the token runs using a binned range join."""

    def explode_bins(df: DataFrame, prefix: str) -> DataFrame:
        bins_expr = f"sequence({prefix}_start div {bin_size}, ({prefix}_start + {prefix}_tokens - 1) div {bin_size})"
        return df.withColumn("cell", explode(expr(bins_expr)))

    start = greatest("doc_start", "run_start")
    end = expr("least(doc_start + doc_tokens, run_start + run_tokens)")
    overlap = struct(
        (start - col("doc_start")).alias("start"),
        (end - start).alias("length"),
        "sequence_id",
        (start - col("run_start") + col("run_offset")).alias("offset"),
    )
    return (
        explode_bins(queued_docs, "doc")
        .join(explode_bins(runs, "run").hint("merge"), "cell")
        .filter((start < end) & (start >= col("cell") * bin_size))
        .repartition("row")
        .groupBy("row", "place")
        .agg(sort_array(collect_list(overlap)).alias("cuts"))
    )


def _build_piece_batch(docs: pa.RecordBatch, id_dtype: np.dtype) -> pa.RecordBatch:
    """Explode ``cuts`` into pieces. They cover the ids in order, so offsets are cumulative lengths."""
    spans = docs["cuts"].flatten()
    pieces = docs.drop_columns(["cuts", "ids"]).take(
        pc.list_parent_indices(docs["cuts"])
    )
    for field in spans.type:
        pieces = pieces.append_column(field.name, spans.field(field.name))
    ids = to_offsets_and_bytes(docs["ids"])[1].view(id_dtype).astype("<u4")
    end_offsets = np.cumsum(spans.field("length").to_numpy()) * ids.itemsize
    return pieces.append_column("ids", to_binary_array(np.append(0, end_offsets), ids))
