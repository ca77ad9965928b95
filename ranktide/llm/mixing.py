"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are sorted in a seeded random order, once per allowed pass, and the resulting stream is split
into blocks. For a source with a target of ``v`` blocks, successive blocks get the quotients ``v / 1, v / 3, v / 5,
...``, and the blocks with the highest quotients are selected. Shards are filled in descending quotient order, so each
has a whole number of blocks per source, and any prefix of the shards is itself an apportionment of the targets.

Sources and blocks stay in DataFrames throughout, and range partitioning spreads a source of any size over many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ranktide.llm.expressions import WORD, null_to_empty, row_key
from ranktide.llm.tables import lookup_join
from ranktide.operators.grouping import attach
from ranktide.operators.ordering import (
    with_window_measures_by_group_size,
    with_range_partitioned_measures,
    row_number_measure,
    running_total_measure,
)
from ranktide.sources.storage import frees_scratch, stage


@dataclass(frozen=True)
class MixSettings:
    """Settings for the size of a mix and its block and shard layout."""

    # Size of the mix as a multiple of the total input word count.
    scale: float = 1.0
    # Maximum number of times a document can be sampled.
    max_passes: int = 1
    block_words: int = 2048
    # Blocks shrink if the average source would get fewer than this, so that small mixes also meet their targets.
    min_blocks_per_source: int = 1000
    blocks_per_shard: int = 8192
    seed: int = 0

    def __post_init__(self):
        if (
            self.scale < 0
            or min(self.max_passes, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "The scale must not be negative, and passes, blocks and shards must hold something."
            )


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a mix."""

    block_words: int
    # One row per source: n_docs, source_size, weight and target. Sizes and targets are in words.
    sources: DataFrame
    # One row per selected block: source, block (its index within the source) and shard.
    blocks: DataFrame
    # One row per document segment in a block: doc_id, source, block, shard, first_word (zero-based) and n_words.
    pieces: DataFrame
    # One row per input row: row_key, doc_id, source, size, source_size, target and taken (words, including repeats).
    documents: DataFrame

    def shard_quotas(self) -> DataFrame:
        """Return the number of blocks per shard and source."""
        return self.blocks.groupBy("shard", "source").agg(count("*").alias("n_blocks"))


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` by cycling through ``pattern``, with sources in code point order, nulls last."""
    sources = stage(documents.select("source").distinct())
    ranked = with_window_measures_by_group_size(
        sources,
        [],
        [asc_nulls_last("source")],
        sources.count(),
        rank=row_number_measure(),
    )
    weights = lit([float(weight) for weight in pattern])
    return ranked.select(
        "source", weights[(col("rank") - 1) % len(pattern)].alias("weight")
    )


@frees_scratch
def plan_mix(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan how much of ``documents`` (doc_id, text, source) to sample, given ``weights`` (source, weight).

    The mix size is divided among sources by weight. Each target is capped at ``max_passes`` times its source's size,
    and the excess is redistributed to the other sources. Each source meets its target to within about one block, and
    the result is deterministic.

    A null source is treated as a separate source. Sources without a positive weight contribute nothing, and multiple
    weights for a source are summed. Null or blank text has size 0. Every row counts as a document, even with a null
    or duplicate id. Quotient ties are broken by source in code point order. A long text spans as many blocks as it
    needs, and empty input produces an empty mix. Other columns are ignored.
    """
    doc_sizes = stage(
        documents.select(
            monotonically_increasing_id().alias("row"),
            row_key("text", "source"),
            col("doc_id").cast("bigint"),
            col("source").cast("string"),
            regexp_count(null_to_empty("text"), lit(WORD)).cast("bigint").alias("size"),
        )
    )
    sources = _compute_source_targets(doc_sizes, weights, settings)
    mean_target = sources.filter(col("target") > 0).agg(avg("target")).first()[0] or 0
    block_words = max(
        1,
        min(
            settings.block_words,
            round(mean_target) // max(settings.min_blocks_per_source, 1),
        ),
    )
    candidate_segments = stage(
        _split_into_blocks(doc_sizes, sources, block_words, settings)
    )
    blocks = stage(_allocate_blocks(candidate_segments, sources, block_words, settings))
    selected_segments = stage(
        attach(
            candidate_segments.drop("opens_block"), blocks, ["source", "block"], "inner"
        )
    )
    sampled_counts = doc_sizes.join(
        selected_segments.groupBy("row").agg(F.sum("n_words").alias("taken")),
        "row",
        "left",
    ).fillna({"taken": 0})
    document_plan = lookup_join(sampled_counts, sources, ["source"], "n_docs").select(
        "row_key", "doc_id", "source", "size", "source_size", "target", "taken"
    )
    return Mix(
        block_words, sources, blocks, selected_segments.drop("row"), document_plan
    )


@frees_scratch
def mix_documents(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each row of ``documents``, with all its columns, as many times as ``plan_mix`` samples it.

    Texts are never truncated: the document in which a source's last block ends is included if at least half of it is
    sampled. Rows with the same id, text and source are all sampled the same number of times.

    A source's selected blocks are a prefix of its stream, so each row only needs to compare its sort key with that of
    the last sampled document. This avoids shuffling texts, unless there are too many sources for ``lookup_join`` to
    broadcast.
    """
    cutoffs = stage(
        _compute_source_cutoffs(
            plan_mix(documents, weights, settings).documents, settings
        )
    )
    keyed_documents = documents.filter(col("text").rlike(WORD)).select(
        row_key("text", "source"),
        col("source").cast("string"),
        struct("*").alias("document"),
    )
    is_past_cutoff = _draw(col("last.pass"), settings) > col("last.draw")
    copies = array_repeat(lit(0), col("last.pass") - is_past_cutoff.cast("int"))
    return (
        lookup_join(keyed_documents, cutoffs, ["source"], "n_docs")
        .withColumn("copy", explode(copies))
        .select("document.*")
    )


def _draw(pass_number: Column, settings: MixSettings) -> Column:
    """Return the seeded random sort key that orders a row within its source for the given pass."""
    return xxhash64(lit(settings.seed), pass_number, "row_key")


def _compute_source_cutoffs(
    document_plan: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return the pass and sort key of the ``last`` whole document sampled per source, with pass 0 if there is none."""
    num_passes = F.round(F.sum("taken") / F.sum("size")).cast("int")
    grouped = document_plan.filter(col("size") > 0).groupBy("source", "row_key")
    pass_counts = grouped.agg(num_passes.alias("pass"), count("*").alias("copies"))
    cutoff = F.max(struct("pass", _draw(col("pass"), settings).alias("draw")))
    return pass_counts.groupBy("source").agg(
        cutoff.alias("last"), F.sum("copies").alias("n_docs")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a common level, capped at its capacity.

    Sources are sorted in the order they would be exhausted. Each one yields a candidate level, assuming that all
    earlier sources are exhausted and the rest share the remaining words. The level rises while that assumption holds
    and falls afterwards, so the maximum is the solution.
    """
    source_totals = doc_sizes.groupBy("source").agg(
        count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    positive_weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = stage(
        attach(source_totals, positive_weights, ["source"]).fillna({"weight": 0})
    )
    num_sources, total_words, total_weight = sources.agg(
        count("*"), F.sum("source_size"), F.sum("weight")
    ).first()

    weight = col("weight")
    capacity = col("source_size") * settings.max_passes
    running_totals = with_window_measures_by_group_size(
        sources.filter(weight > 0),
        [],
        [capacity / weight, "source"],
        num_sources,
        supplied=running_total_measure(capacity),
        weighed=running_total_measure(weight),
    )
    level = try_divide(
        settings.scale * (total_words or 0) - (col("supplied") - capacity),
        (total_weight or 0) - (col("weighed") - weight),
    )
    max_level = running_totals.agg(F.max(level)).first()[0] or 0.0
    return sources.withColumn(
        "target", least(capacity.cast("double"), weight * max_level)
    )


def _split_into_blocks(
    doc_sizes: DataFrame, sources: DataFrame, block_words: int, settings: MixSettings
) -> DataFrame:
    """Sort each source in a new seeded random order per pass, and split its documents at block boundaries."""
    active_sources = sources.filter(col("target") > 0).select("source", "n_docs")
    doc_passes = lookup_join(
        doc_sizes.filter(col("size") > 0), active_sources, ["source"], "n_docs"
    ).withColumn("pass", explode(sequence(lit(1), lit(settings.max_passes))))
    with_sort_keys = doc_passes.select(
        "row",
        "doc_id",
        "source",
        "size",
        "pass",
        _draw(col("pass"), settings).alias("draw"),
    )
    with_offsets = with_range_partitioned_measures(
        with_sort_keys,
        ["source"],
        ["pass", "draw", "doc_id", "row"],
        end=running_total_measure("size"),
    )
    doc_start = col("end") - col("size")
    block_start = col("block") * block_words
    spanned_blocks = expr(
        f"sequence((end - size) DIV {block_words}, (end - 1) DIV {block_words})"
    )
    return with_offsets.withColumn("block", explode(spanned_blocks)).select(
        "row",
        "doc_id",
        "source",
        "block",
        (greatest(doc_start, block_start) - doc_start).alias("first_word"),
        (
            least("end", block_start + block_words) - greatest(doc_start, block_start)
        ).alias("n_words"),
        (doc_start <= block_start).alias("opens_block"),
    )


def _allocate_blocks(
    candidate_segments: DataFrame,
    sources: DataFrame,
    block_words: int,
    settings: MixSettings,
) -> DataFrame:
    """Select the blocks with the highest quotients and assign them to shards in rank order."""
    target_blocks = col("target") / block_words
    # Round up for an exhausted source to make room for its final partial block.
    is_exhausted = col("target") >= col("source_size") * settings.max_passes
    votes = sources.select(
        "source",
        "n_docs",
        when(is_exhausted, ceil(target_blocks)).otherwise(target_blocks).alias("votes"),
    )
    num_blocks = round(
        votes.agg(F.sum(col("votes").cast("decimal(28, 6)"))).first()[0] or 0
    )
    quotients = lookup_join(
        candidate_segments.filter("opens_block"), votes, ["source"], "n_docs"
    ).select(
        "source", "block", (col("votes") / (2 * col("block") + 1)).alias("quotient")
    )
    ranked = with_range_partitioned_measures(
        quotients,
        [],
        [desc("quotient"), asc_nulls_last("source")],
        place=row_number_measure(),
    )
    selected_blocks = ranked.filter(col("place") <= num_blocks)
    return selected_blocks.selectExpr(
        "source", "block", f"(place - 1) DIV {settings.blocks_per_shard} AS shard"
    )
