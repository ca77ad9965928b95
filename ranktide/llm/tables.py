"""Helpers to read, sample and join skewed corpus tables, where one key may account for a third of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ranktide.llm.expressions import nested_literal
from ranktide.operators.grouping import attach
from ranktide.sources.storage import stage
from ranktide.sources.tables import require_columns, table_path

BROADCAST_KEYS_SETTING = "spark.ranktide.broadcastKeys"
DEFAULT_BROADCAST_KEYS = 20_000

CORPUS_TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
    "url_labels": ("url", "is_bad"),
}

_DRAWS = 2**40

# Bloom filter sizing for ``prefilter_documents``: keys per 64-bit word, bits set per key, and maximum word count.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_MAX_WORDS = 1 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the expected columns of ``<data_dir>/<name>.parquet``, raising an error that lists any missing ones."""
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, CORPUS_TABLES[name], name)
    return df.select(*CORPUS_TABLES[name])


def create_literal_table(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, so that executors need no Python workers to evaluate it."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(records, f"array<struct<{schema}>>"))
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    weight: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a skew-resistant inner or left join to a staged lookup table with one narrow row per key.

    ``weight`` names the lookup column holding each key's row count. The join is null-safe. If the lookup has at most
    ``n`` keys (``spark.ranktide.broadcastKeys``), it is broadcast in full. Otherwise only hot keys are broadcast: those
    with more than ``1/n`` of the rows, of which there are fewer than ``n``. The remaining rows are shuffled.
    """
    broadcast_limit = int(
        df.sparkSession.conf.get(BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS))
    )
    n_keys, total_weight, max_weight = lookup.agg(
        count("*"), F.sum(weight), F.max(weight)
    ).first()
    if n_keys <= broadcast_limit:
        return attach(df, broadcast(lookup), join_keys, how)
    if max_weight <= total_weight // broadcast_limit:
        return attach(df, lookup, join_keys, how)
    hot_keys = broadcast(lookup.filter(col(weight) > total_weight // broadcast_limit))
    return attach(df, hot_keys, join_keys, "inner").unionByName(
        attach(attach(df, hot_keys, join_keys, "anti"), lookup, join_keys, how)
    )


def join_results(
    documents: DataFrame, results: DataFrame, key: Column, how: str = "inner"
) -> DataFrame:
    """Join ``results`` on ``row_key``, wrapping each input row in a ``document`` struct to avoid name collisions."""
    return documents.select(key, struct("*").alias("document")).join(
        results, "row_key", how
    )


def prefilter_documents(
    documents: DataFrame, results: DataFrame, key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``documents`` into candidates whose ``key`` may match a ``row_key`` in staged ``results``, and the rest.

    The split shuffles no text, so only the candidates need shuffling for a join. It uses a broadcast Bloom filter of
    bounded size with a false positive rate of about 0.5%, which rises beyond four million keys.
    """
    n_words = min(results.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = pmod(xxhash64("row_key"), lit(n_words)).alias("word")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, pmod(hash(row_key, {n}), 64))" for n in range(_BITS_PER_KEY)
        )
    )
    bloom = stage(results.groupBy(word_index).agg(bit_or(mask).alias("bits")))
    keyed = documents.select(key, struct("*").alias("document")).select("*", word_index)
    joined = keyed.join(broadcast(bloom), "word", "left")
    may_match = col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(may_match).select("document.*"), joined.filter(
        ~may_match
    ).select("document.*")


def bounded_sample(df: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Sample at most ``size`` rows by hashing their values, so the result does not depend on partitioning."""
    row_hash = pmod(xxhash64(lit(seed), *df.columns), lit(_DRAWS))
    candidates = df.filter(row_hash < _DRAWS * 2 * size / max(df.count(), 1))
    return candidates.orderBy(row_hash).limit(size)
