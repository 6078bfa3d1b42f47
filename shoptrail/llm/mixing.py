"""Mix sources according to target weights, using only Spark SQL.

Each source becomes a stream of full passes over its shuffled documents, truncated at its target and
divided into blocks. A tree of multivariate hypergeometric draws splits the sources' exact block
quotas across the output shards. Each shard then samples its own blocks and shuffles them locally.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shoptrail.llm.frames import array_literal, add_running_totals, unique_column_name
from shoptrail.llm.text import text_or_empty, words
from shoptrail.operators.joins import lookup_join
from shoptrail.workspace import materialize_with_metrics, get_shuffle_partitions

_BRANCHING_FACTOR = 4
_BLOCKS_PER_SHARD = 256
_MIN_SHARDS = 16

# A prime larger than any block quota, so that modular multiplication by it permutes the blocks.
_STRIDE = 2**31 - 1


@dataclass(frozen=True)
class MixSettings:
    """Mix settings: ``share`` is its size relative to the corpus; ``max_passes`` caps upsampling."""

    share: float = 1.0
    max_passes: int = 3
    shard_words: int = 1 << 22
    seed: int = 0


class MixPlan:
    """A sampling plan for mixing ``docs``, built from their ids, sources and word counts.

    ``weights`` is a DataFrame of ``source`` and ``weight``, or a sequence assigned round-robin to
    the sources in code point order, nulls last. Sources without a positive weight are not sampled.
    Each source ends up within half a document of its target, and the result is deterministic.

    A null source is treated as a regular source. Null and empty texts have size 0 and are sampled
    as often as their neighbors. Duplicate rows count as separate documents, extra columns do not
    affect the plan, and empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame | Sequence[float],
        settings: MixSettings = MixSettings(),
    ):
        self._docs = docs
        self._seed = lit(settings.seed)
        doc_sizes = docs.select(
            _document_key().alias("doc"), size(words(text_or_empty())).alias("size")
        )
        # Wrap the source in a struct to make the join key null-safe.
        source_key = struct(col("doc.source").alias("source")).alias("origin")
        doc_offsets, _ = add_running_totals(
            doc_sizes.select("doc", source_key, col("size").cast("long")),
            ["origin", xxhash64(self._seed, "doc"), "doc"],
            before=col("size"),
            place=lit(1),
        )
        sources = doc_offsets.groupBy("origin").agg(
            F.sum("size").alias("source_size"), F.min("before").alias("source_start")
        )
        sources, total_words = _allocate_word_targets(
            _with_weights(sources, weights), settings
        )

        self.shards = max(_MIN_SHARDS, math.ceil(total_words / settings.shard_words))
        block_words = max(1, math.ceil(total_words / (self.shards * _BLOCKS_PER_SHARD)))
        quotas = sources.select(
            "origin", ceil(col("target") / block_words).alias("quota")
        )
        blocks = sample_blocks(
            split_quotas(quotas, self.shards, settings.seed), settings.seed
        )
        self._draws = (
            _expand_passes(
                lookup_join(doc_offsets, sources, "origin"), settings.max_passes
            )
            .withColumn("block", expr(f"offset div {block_words}"))
            .withColumn("block", coalesce("block", -1 - col("place")))
            .join(blocks.hint("merge"), ["origin", "block"], "left")
        )

    def tally(self) -> DataFrame:
        """Return each input row's sampled word count (``taken``) and its assigned ``shards``."""
        return (
            self._draws.groupBy("place", "doc", "size", "source_size", "target")
            .agg(sort_array(collect_list("shard")).alias("shards"))
            .select(
                "doc.doc_id",
                "size",
                "source_size",
                "target",
                (col("size") * size("shards")).alias("taken"),
                "doc.source",
                "shards",
            )
        )

    def documents(self, shard_column: str | None = "shard") -> DataFrame:
        """Return the mixed documents, one row per sampled copy, shuffled within each shard.

        The shard id is added as ``shard_column``, replacing any column of that name. If there are
        more shards than shuffle partitions, each partition holds a contiguous range of whole shards.
        """
        key_col, sample_col, row_num_col = (
            unique_column_name(self._docs, name) for name in ("doc", "draws", "copy")
        )
        sort_key = struct(
            "shard", xxhash64(self._seed, "place", "offset").alias("turn")
        )
        sampled = self._draws.filter("shard IS NOT NULL").select(
            col("doc").alias(key_col), sort_key.alias(sample_col)
        )
        num_partitions = min(
            self.shards,
            max(_MIN_SHARDS, get_shuffle_partitions(self._docs.sparkSession)),
        )
        mixed = (
            self._docs.withColumn(key_col, _document_key())
            .withColumn(
                row_num_col,
                row_number().over(Window.partitionBy(key_col).orderBy(lit(0))),
            )
            .filter(col(row_num_col) == 1)
            .join(sampled.hint("merge"), key_col)
            .repartitionById(
                num_partitions,
                expr(f"int({sample_col}.shard * {num_partitions}L div {self.shards})"),
            )
            .sortWithinPartitions(col(sample_col)["shard"], col(sample_col)["turn"])
        )
        if shard_column:
            mixed = mixed.withColumn(shard_column, col(sample_col)["shard"])
        return mixed.drop(key_col, sample_col, row_num_col)


def _document_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("content"))


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(struct("source").alias("origin")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return sources.join(source_weights, "origin", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    ranked, _ = add_running_totals(
        sources, [col("origin.source").asc_nulls_last()], rank=lit(1)
    )
    weight = array_literal(weights, "double")[col("rank") % len(weights)]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _allocate_word_targets(
    sources: DataFrame, settings: MixSettings
) -> tuple[DataFrame, float]:
    """Allocate words by weight, redistributing the excess of sources capped by ``max_passes``.

    Returns the sources with their ``target``, and the sum of the targets.
    """
    weight = col("weight")
    max_words = col("source_size") * settings.max_passes
    sources, totals = materialize_with_metrics(
        sources, words=F.sum("source_size"), weight=F.sum(weight)
    )
    word_budget = (totals["words"] or 0) * settings.share
    words_per_weight = 0.0
    capped_words = 0
    uncapped_weight = totals["weight"]
    num_capped = 0
    while uncapped_weight:
        words_per_weight = max(
            words_per_weight, (word_budget - capped_words) / uncapped_weight
        )
        is_capped = weight * words_per_weight > max_words
        prev_num_capped = num_capped
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight).otherwise(0)),
        ).first()
        if num_capped == prev_num_capped:
            break
    target = least(weight * words_per_weight, max_words.cast("double"))
    return sources.withColumn("target", target), capped_words + words_per_weight * (
        uncapped_weight or 0
    )


def _expand_passes(docs: DataFrame, max_passes: int) -> DataFrame:
    """Emit a row for each pass that includes a document, with its ``offset`` in the source stream.

    A pass includes the documents whose midpoint falls before the target. A document that is never
    included keeps a single row with a null offset.
    """
    offsets = transform(
        sequence(lit(0), lit(max_passes - 1)),
        lambda pass_index: pass_index * col("source_size")
        + col("before")
        - col("source_start"),
    )
    sampled_offsets = F.filter(
        offsets, lambda offset: offset + col("size") / 2 < col("target")
    )
    return docs.withColumn("offset", explode_outer(sampled_offsets))


def _replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, indexed from 0, spreading large counts across tasks."""
    last_index = col(count_col) - 1
    chunk_size = lit(_BLOCKS_PER_SHARD)
    chunks = df.withColumn(
        index_col, explode(sequence(lit(0), last_index, chunk_size))
    ).hint("rebalance")
    return chunks.withColumn(
        index_col,
        explode(
            sequence(index_col, least(col(index_col) + chunk_size - 1, last_index))
        ),
    )


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each source's block quota across shards, returning ``origin``, ``shard`` and ``quota``.

    Each tree node is a contiguous range of shards, identified by its first shard. A node holds one
    row per block, and its children sample their share of rows without replacement, which makes their
    quotas multivariate hypergeometric. Shard totals differ by at most one block.
    """
    nodes = quotas.filter("quota > 0").withColumn("shard", lit(0))
    spans = [1]
    while spans[-1] * _BRANCHING_FACTOR < num_shards:
        spans.append(spans[-1] * _BRANCHING_FACTOR)
    for span in reversed(spans):
        random_key = xxhash64(lit(seed), lit(span), "shard", "origin", "ticket")
        ranked_blocks, totals = add_running_totals(
            _replicate_rows(nodes, "quota", "ticket").select(
                "shard", random_key.alias("lot"), "origin"
            ),
            ["shard", "lot", "origin"],
            drawn=lit(1),
        )
        child = expr(
            f"int(drawn * {num_shards} div {max(totals['drawn'], 1)} div {span} * {span})"
        )
        nodes = ranked_blocks.groupBy("origin", child.alias("shard")).agg(
            count("*").alias("quota")
        )
    return nodes


def sample_blocks(quotas: DataFrame, seed: int) -> DataFrame:
    """Fill each shard's quota with a disjoint range from a permutation of the source's blocks."""
    quota_offsets, _ = add_running_totals(
        quotas, ["origin", "shard"], start=col("quota")
    )
    source_stats = quota_offsets.groupBy("origin").agg(
        F.min("start").alias("first"),
        F.sum("quota").alias("blocks"),
        count("*").alias("shards"),
    )
    block_ranges = lookup_join(quota_offsets, source_stats, "origin", weight="shards")
    position = col("start") - col("first") + col("step")
    shift = pmod(xxhash64(lit(seed), "origin"), "blocks")
    return _replicate_rows(block_ranges, "quota", "step").select(
        "origin", ((position * _STRIDE + shift) % col("blocks")).alias("block"), "shard"
    )
