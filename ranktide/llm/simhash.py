"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a Gray-order index.

Fingerprints are deduplicated first, so a group of exact duplicates costs the same as one document. They are then
bucketed so that every near-duplicate pair shares a bucket. Each task searches the index of its buckets, and the
resulting edges are merged into connected components. No pair is missed, and the full pair list is never materialized.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ranktide.llm.batches import Batches, map_records, rebatch_by_key
from ranktide.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_edges,
)
from ranktide.llm.expressions import row_key, encode_utf8
from ranktide.llm.gray_index import find_hamming_pairs
from ranktide.llm.tables import join_results, lookup_join, prefilter_documents
from ranktide.operators.grouping import get_first_per_group, union_all
from ranktide.sources.storage import frees_scratch, stage
from ranktide.sources.tables import empty_table

_BITS = 64
_BYTES_SPLIT_AT_ONCE = 1 << 20
_WHITE_SPACE = re.compile(rb"\s|\Z")


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for fingerprinting and near-duplicate matching."""

    shingle_words: int = 3
    # Maximum Hamming distance, in bits, between matching fingerprints.
    max_distance: int = 3
    # XXH64 seed.
    seed: int = 42
    # Buckets with more distinct fingerprints than this are split further. This only affects memory and speed.
    bucket_rows: int = 200_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance < _BITS:
            raise ValueError(
                "Shingles need at least one word, and the distance must be from 0 to 63 bits."
            )


def fingerprint_documents(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the ``row_key``, doc_id and signed 64-bit ``fingerprint`` of each row of ``documents`` (doc_id, text).

    A bit is set if it is set in more than half of the word shingle hashes, counting repeats, after ASCII lowercasing.
    A text shorter than the shingle size is treated as a single shingle; a null or blank text has fingerprint 0.
    """
    texts = documents.select(
        row_key("text"), col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    return map_records(
        texts,
        lambda rows: (
            (key, doc_id, _fingerprint(text, settings)) for key, doc_id, text in rows
        ),
        "row_key string, doc_id bigint, fingerprint bigint",
    )


@frees_scratch
def group_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Assign each row (row_key, doc_id, fingerprint) to its connected component of near duplicates.

    ``component_id`` is the minimum doc_id in the component, and is null only if every id is null. ``group_size`` is
    the component's row count, and ``first_row_key`` is the key of the row with the minimum id.
    """
    fingerprints = stage(fingerprints.select("row_key", "doc_id", "fingerprint"))
    first_row = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key"))
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(
            first_row.alias("first"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        _build_near_duplicate_edges(distinct, settings)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = stage(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("parent", "fingerprint")
        )
    )
    groups = stage(
        with_roots.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("copies").alias("group_size")
        )
    )
    group_lookup = lookup_join(
        with_roots.drop("first"), groups, ["root"], "group_size"
    ).selectExpr(
        "fingerprint",
        "copies",
        "first.doc_id AS component_id",
        "group_size",
        "first.row_key AS first_row_key",
    )
    return lookup_join(
        fingerprints, stage(group_lookup), ["fingerprint"], "copies"
    ).drop("copies")


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the fingerprint and group of every row of ``documents``, including rows with a null or duplicate id.

    See ``fingerprint_documents`` and ``group_fingerprints`` for the output columns. Texts are never truncated.
    Empty input returns no rows. Other input columns are ignored.
    """
    return group_fingerprints(fingerprint_documents(documents, settings), settings)


@frees_scratch
def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all input columns regardless of name.

    The row with the smallest doc_id is kept, nulls last. Ties on id and text are broken by the remaining columns.
    Null and blank texts count as duplicates of each other, so only one is kept. Documents are prefiltered to avoid
    shuffling texts that have no near duplicate.
    """
    duplicates = near_duplicate_groups(documents, settings).filter(
        col("group_size") > 1
    )
    duplicates = stage(
        duplicates.select(
            "row_key", (col("row_key") != col("first_row_key")).alias("dropped")
        ).distinct()
    )
    candidates, unique = prefilter_documents(documents, duplicates, row_key("text"))
    retained = join_results(
        candidates, duplicates.filter("dropped"), row_key("text"), "anti"
    )
    tie_breaker = to_json(col("document").dropFields("text"))
    return unique.union(
        get_first_per_group(retained, ["row_key"], [tie_breaker]).select("document.*")
    )


def _fingerprint(text: bytes, settings: SimHashSettings) -> int:
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_chunks(text.lower(), settings.shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(settings.seed)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _iter_shingle_chunks(text: bytes, shingle_size: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in chunks, to avoid materializing the full word list of a very long text."""
    words, start, n_words = [], 0, 0
    while start < len(text):
        end = _WHITE_SPACE.search(text, start + _BYTES_SPLIT_AT_ONCE).end()
        chunk_words = text[start:end].split()
        words = words[max(len(words) - shingle_size + 1, 0) :] + chunk_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
        start, n_words = end, n_words + len(chunk_words)
    if 0 < n_words < shingle_size:
        yield iter([b" ".join(words)])


def _build_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Build spanning edges between distinct fingerprints, enough to connect every near-duplicate pair."""
    if settings.max_distance == 0:
        return empty_table(fingerprints.sparkSession, EDGE_SCHEMA)

    def find_edges(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "bucket"):
            values = batch["fingerprint"].to_numpy()
            yield build_spanning_edges(
                values,
                find_hamming_pairs(
                    values, batch["bucket"].to_numpy(), settings.max_distance
                ),
            )

    return (
        _assign_buckets(fingerprints, settings)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def _assign_buckets(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign distinct fingerprints to bounded-size buckets so that every near-duplicate pair shares at least one.

    A near-duplicate pair must match on at least one of ``max_distance + 1`` bit blocks, so each block's value is a
    bucket key. The same holds for the bits outside that block, which are used to split oversized buckets further.
    """
    n_blocks = settings.max_distance + 1
    free_bits = _BITS
    finalized = []
    bucketed = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "fingerprint AS rest"
    )
    while width := free_bits // n_blocks:
        free_bits -= width
        bucketed = bucketed.select(
            "fingerprint",
            inline(
                array(
                    *[_bucket_by_bit_block(n * width, width) for n in range(n_blocks)]
                )
            ),
        )
        oversized = stage(
            bucketed.groupBy("bucket")
            .count()
            .filter(col("count") > settings.bucket_rows)
        )
        if oversized.isEmpty():
            break
        flagged = stage(lookup_join(bucketed, oversized, ["bucket"], "count", "left"))
        finalized.append(flagged.filter(isnull("count")))
        bucketed = flagged.filter(isnotnull("count"))
    return union_all(
        df.select("bucket", "fingerprint") for df in [*finalized, bucketed]
    )


def _bucket_by_bit_block(start: int, width: int) -> Column:
    """Return the ``bucket`` key for one block of the free bits, and the ``rest`` of the bits with it spliced out."""
    remaining_bits = col("rest")
    shifted = shiftrightunsigned(remaining_bits, start)
    high_bits = shiftleft(shiftrightunsigned(shifted, width), start)
    return struct(
        xxhash64("bucket", lit(start), shifted.bitwiseAND(2**width - 1)).alias(
            "bucket"
        ),
        high_bits.bitwiseOR(remaining_bits.bitwiseAND(2**start - 1)).alias("rest"),
    )
