"""Deduplicate lines across documents, using an index that supports incremental adds and removals.

A line's key is the line with leading and trailing ASCII whitespace stripped and A to Z lowercased. A key that meets the
minimum length and document count is *common*, and only its *owner*, the largest doc_id containing it, keeps it.

The index has three tables. ``references`` maps keys to documents, and ``counts`` stores each key's document count and
owner; both are exact, keyed by 128-bit digests. ``filters`` stores the common keys in sharded cuckoo filters, which
prune nearly all lines before the join to the counts. The counts in turn eliminate false positives, determine exactly
when to insert or delete a key, and allow an overflowing shard to be rebuilt.

If the filters and common keys are small enough to broadcast, texts are cleaned map-side. Otherwise the digests are
joined to the counts, and texts with lines to drop are shuffled once.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from hashlib import blake2b
from itertools import islice
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ranktide.llm.batches import Batches, map_records
from ranktide.llm.cuckoo import CuckooFilter
from ranktide.llm.expressions import let, null_to_empty, row_key, encode_utf8
from ranktide.llm.tables import join_results, lookup_join, prefilter_documents
from ranktide.operators.grouping import attach, union_all
from ranktide.sources.storage import frees_scratch, read_text_file, stage, write_note
from ranktide.sources.tables import empty_table

# The first half of a digest selects the shard, and the second is inserted into that shard's filter.
_KEY_COLUMNS = ("key_high", "key_low")
_SCHEMAS = {
    "references": "key_high bigint, key_low bigint, doc_id bigint",
    "counts": "key_high bigint, key_low bigint, n_docs bigint, owner bigint",
    "filters": "shard bigint, slots binary",
}
_LINE_SCHEMA = "row_key string, doc_id bigint, key_high bigint, key_low bigint, positions array<int>"
_SETTINGS_FILE = "_settings"

# A 16-byte digest plus an 8-byte owner id.
_COMMON_KEY_BYTES = 24
_PROBE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class LineDedupSettings:
    """Thresholds that define a common line. ``shard_rows`` and ``max_broadcast_bytes`` only affect memory and speed."""

    min_chars: int = 40
    min_documents: int = 5
    # Target number of common keys per filter, and of lines a task holds in memory when probing a filter.
    shard_rows: int = 500_000
    # Filters are broadcast up to this total size. Above it, the line keys are shuffled by shard instead.
    # If the common keys and their owners also fit, they are broadcast too and texts are cleaned map-side.
    max_broadcast_bytes: int = 64 << 20


@dataclass(frozen=True)
class LineIndex:
    """An index of the lines in a set of documents. ``add`` and ``remove`` return a new index and leave this one usable.

    Rows that share a doc_id count as one document, so adding a document is idempotent. Rows with a null id count as
    one document that ranks below all others. A null text is treated as one empty line.

    An update reads only the texts passed to it but rewrites the whole counts table, so update in large batches.
    """

    settings: LineDedupSettings
    shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, settings: LineDedupSettings = LineDedupSettings()
    ) -> "LineIndex":
        """Create an empty index."""
        return cls(
            settings,
            1,
            **{name: empty_table(spark, schema) for name, schema in _SCHEMAS.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load an index written by ``save``. Fails if the write was incomplete."""
        metadata = json.loads(read_text_file(spark, f"{folder}/{_SETTINGS_FILE}"))
        tables = {
            name: spark.read.schema(schema).parquet(f"{folder}/{name}")
            for name, schema in _SCHEMAS.items()
        }
        return cls(
            LineDedupSettings(**metadata["settings"]), metadata["shards"], **tables
        )

    def save(self, folder: str) -> None:
        """Write the index to ``folder``, which must not already contain one."""
        for name in _SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        metadata = {"settings": asdict(self.settings), "shards": self.shards}
        write_note(
            self.counts.sparkSession, f"{folder}/{_SETTINGS_FILE}", json.dumps(metadata)
        )

    @frees_scratch
    def add(self, documents: DataFrame) -> "LineIndex":
        """Return a new index with ``documents`` (doc_id, text) added. Previously indexed texts are not reread."""
        return self._with_lines(_extract_line_keys(documents, self.settings.min_chars))

    @frees_scratch
    def remove(self, documents: DataFrame) -> "LineIndex":
        """Return a new index as if these doc_ids had never been added. Needs no texts, and ignores unknown ids."""
        removed_ids = stage(documents.select(col("doc_id").cast("bigint")).distinct())
        removed_owners = removed_ids.withColumnRenamed("doc_id", "owner")
        remaining_references = stage(
            attach(self.references, removed_ids, ["doc_id"], "anti")
        )
        orphaned_keys = stage(attach(self.counts, removed_owners, ["owner"], "semi"))
        return self._updated(
            remaining_references,
            _count_updates(
                attach(self.counts, removed_owners, ["owner"], "anti"),
                before="n_docs",
                owner="owner",
            ),
            _count_updates(orphaned_keys, before="n_docs"),
            _count_updates(
                attach(self.references, removed_ids, ["doc_id"], "semi"), change=-1
            ),
            _count_updates(
                lookup_join(
                    remaining_references, orphaned_keys, _KEY_COLUMNS, "n_docs"
                ),
                owner="doc_id",
            ),
        )

    @frees_scratch
    def clean(self, documents: DataFrame) -> DataFrame:
        """Remove from each row of ``documents`` the common lines that it does not own.

        Adds ``kept_text``, ``n_lines``, ``n_dropped`` and ``dropped_lines`` (zero-based positions), overwriting input
        columns with those names; ``text`` and all others are unchanged. Texts are processed in full. ``kept_text`` is
        empty if the text is null or every line is dropped. Duplicate rows are kept, and empty input gives empty output.
        """
        text = null_to_empty("document.text")
        dropped_positions = coalesce("positions", array().cast("array<int>"))
        output_columns = {
            "kept_text": when(isnull("positions"), text).otherwise(
                _drop_lines(text, dropped_positions)
            ),
            "n_lines": octet_length(text).cast("bigint")
            - octet_length(F.replace(text, lit("\n")))
            + 1,
            "n_dropped": size(dropped_positions).cast("bigint"),
            "dropped_lines": dropped_positions,
        }
        return (
            self._with_losses(documents.drop(*output_columns))
            .withColumns(output_columns)
            .select("document.*", *output_columns)
        )

    def _with_lines(self, lines: DataFrame) -> "LineIndex":
        incoming_references = lines.select(*_KEY_COLUMNS, "doc_id").distinct()
        new_references = stage(
            attach(
                incoming_references,
                self.references,
                incoming_references.columns,
                "anti",
            )
        )
        return self._updated(
            self.references.unionByName(new_references),
            _count_updates(self.counts, before="n_docs", owner="owner"),
            _count_updates(new_references, change=1, owner="doc_id"),
        )

    def _updated(self, references: DataFrame, *updates: DataFrame) -> "LineIndex":
        """Aggregate count updates by key, and update the filters for keys that crossed the ``min_documents`` threshold."""
        totals = stage(
            union_all(updates)
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.sum("before").alias("before"),
                F.sum(col("before") + col("change")).alias("n_docs"),
                F.max("owner").alias("owner"),
            )
        )
        was_common, is_common = (
            col(name) >= self.settings.min_documents for name in ("before", "n_docs")
        )
        n_shards = max(
            self.shards,
            1
            << (
                totals.filter(is_common).count() // self.settings.shard_rows
            ).bit_length(),
        )
        keys = totals.filter(was_common | is_common).select(
            _shard(n_shards),
            "key_low",
            was_common.alias("was_common"),
            is_common.alias("is_common"),
        )
        reusable_filters = (
            self.filters if n_shards == self.shards else self.filters.limit(0)
        )
        filters = (
            keys.groupBy("shard")
            .cogroup(reusable_filters.groupBy("shard"))
            .applyInArrow(_update_filter, _SCHEMAS["filters"])
        )
        counts = totals.filter(col("n_docs") > 0).drop("before")
        return replace(
            self,
            shards=n_shards,
            references=references,
            counts=counts,
            filters=stage(filters),
        )

    def _with_losses(self, documents: DataFrame) -> DataFrame:
        """Return each row as a ``document`` struct with the ``positions`` of lines to drop (null if there are none)."""
        filter_bytes = self.filters.agg(F.sum(octet_length("slots"))).first()[0] or 0
        remaining_bytes = self.settings.max_broadcast_bytes - filter_bytes
        common_keys = self.counts.filter(col("n_docs") >= self.settings.min_documents)
        document = struct("*").alias("document")
        if common_keys.count() * _COMMON_KEY_BYTES <= remaining_bytes:
            return documents.select(
                document, self._losses_in_place(common_keys).alias("positions")
            )

        lines = _extract_line_keys(documents, self.settings.min_chars)
        candidates = stage(
            self._probe_in_place(lines)
            if remaining_bytes >= 0
            else self._probe_by_shard(stage(lines))
        )
        dropped_positions = stage(
            lookup_join(candidates, common_keys, _KEY_COLUMNS, "n_docs")
            .filter(~col("doc_id").eqNullSafe(col("owner")))
            .groupBy("row_key")
            .agg(sort_array(flatten(collect_set("positions"))).alias("positions"))
        )
        candidate_docs, unchanged_docs = prefilter_documents(
            documents, dropped_positions, row_key("text")
        )
        joined = join_results(
            candidate_docs, dropped_positions, row_key("text"), "left"
        ).select("document", "positions")
        return joined.union(unchanged_docs.select(document, lit(None)))

    def _losses_in_place(self, common_keys: DataFrame) -> Column:
        """Find the line positions to drop map-side: probe the filters, then verify hits against the exact keys."""
        sc = common_keys.sparkSession.sparkContext
        n_shards = self.shards
        min_chars = self.settings.min_chars
        table = common_keys.select(*_KEY_COLUMNS, "owner").toArrow()
        packed_keys = (
            np.column_stack([table[name].to_numpy() for name in _KEY_COLUMNS])
            .astype("<i8")
            .view("S16")
            .ravel()
        )
        sort_order = packed_keys.argsort()
        broadcast_keys = sc.broadcast(
            (packed_keys[sort_order], table["owner"].take(sort_order).combine_chunks())
        )
        broadcast_filters = sc.broadcast(dict(self.filters.collect()))

        @arrow_udf("array<int>")
        def find_positions_to_drop(ids: pa.Array, texts: pa.Array) -> pa.Array:
            (keys, owners), doc_ids, dropped_positions = (
                broadcast_keys.value,
                ids.to_pylist(),
                [[] for _ in range(len(ids))],
            )
            lines = (
                (row, *line)
                for row, text in enumerate(texts)
                for line in _hash_lines(text.as_py(), min_chars)
            )
            while batch := list(islice(lines, _PROBE_BATCH_SIZE)):
                digests = np.array([digest for _, digest, _ in batch], "S16")
                hits = np.flatnonzero(
                    _probe_filters(
                        broadcast_filters.value,
                        n_shards,
                        *digests.view("<i8").reshape(-1, 2).T,
                    )
                )
                starts, ends = (
                    np.searchsorted(keys, digests[hits], side)
                    for side in ("left", "right")
                )
                for hit, owner in zip(
                    hits[starts < ends], owners.take(starts[starts < ends]).to_pylist()
                ):
                    row, _, positions = batch[hit]
                    if doc_ids[row] != owner:
                        dropped_positions[row] += positions
            return pa.array(
                [sorted(positions) or None for positions in dropped_positions],
                pa.list_(pa.int32()),
            )

        return find_positions_to_drop(col("doc_id").cast("bigint"), encode_utf8("text"))

    def _probe_in_place(self, lines: DataFrame) -> DataFrame:
        """Return the lines that may be common, broadcasting the filters to avoid a shuffle."""
        n_shards = self.shards
        broadcast_filters = lines.sparkSession.sparkContext.broadcast(
            dict(self.filters.collect())
        )

        def probe(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.filter(
                    _probe_filters(
                        broadcast_filters.value,
                        n_shards,
                        *(batch[name].to_numpy() for name in _KEY_COLUMNS),
                    )
                )

        return lines.mapInArrow(probe, _LINE_SCHEMA)

    def _probe_by_shard(self, lines: DataFrame) -> DataFrame:
        """Probe the filters via a shuffle. Large shards are salted into slices, each with a copy of the filter."""
        sharded = lines.withColumn("shard", _shard(self.shards))
        shard_sizes = (
            sharded.groupBy("shard")
            .count()
            .withColumn("slices", ceil(col("count") / self.settings.shard_rows))
        )
        shard_sizes = stage(shard_sizes)
        salted = lookup_join(sharded, shard_sizes, ["shard"], "count").select(
            *sharded.columns,
            pmod(xxhash64("row_key", "key_low"), col("slices")).alias("slice"),
        )
        replicated_filters = self.filters.join(shard_sizes, "shard").select(
            "shard",
            "slots",
            explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
        )
        cogrouped = (
            salted.distinct()
            .groupBy("shard", "slice")
            .cogroup(replicated_filters.groupBy("shard", "slice"))
        )
        return cogrouped.applyInArrow(_probe_slice, _LINE_SCHEMA)


@frees_scratch
def deduplicate_lines(
    documents: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Index and clean ``documents`` in a single call. See ``LineIndex.add`` and ``LineIndex.clean``."""
    return (
        LineIndex.empty(documents.sparkSession, settings)
        .add(documents)
        .clean(documents)
    )


def _extract_line_keys(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per document and key of at least ``min_chars`` code points, with the key's line positions."""

    def hash_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row_id, doc_id, text in rows:
            for digest, positions in _hash_lines(text, min_chars):
                yield row_id, doc_id, *unpack("<qq", digest), positions

    texts = documents.select(
        row_key("text"), col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    return map_records(texts, hash_documents, _LINE_SCHEMA)


def _hash_lines(text: bytes, min_chars: int) -> Iterable[tuple[bytes, list[int]]]:
    """Return the digest and line positions of each key in ``text`` with at least ``min_chars`` code points."""
    positions: dict[bytes, list[int]] = {}
    for position, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        # A UTF-8 code point takes at most four bytes, so only short keys need to be decoded.
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            positions.setdefault(blake2b(key, digest_size=16).digest(), []).append(
                position
            )
    return positions.items()


def _probe_filters(
    filters: dict[int, bytes], n_shards: int, key_high: np.ndarray, key_low: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the keys that may be in their shard's filter."""
    line_shards = key_high % n_shards
    hits = np.zeros(len(key_low), bool)
    for shard, slots in filters.items():
        in_shard = line_shards == shard
        hits[in_shard] = CuckooFilter.from_bytes(slots).may_hold(key_low[in_shard])
    return hits


def _count_updates(
    df: DataFrame, before: str = "0", change: int = 0, owner: str = "NULL"
) -> DataFrame:
    """Build update rows for the counts table: a key's previous count, a delta and a candidate owner."""
    return df.selectExpr(
        *_KEY_COLUMNS,
        f"bigint({before}) AS before",
        f"{change} AS change",
        f"bigint({owner}) AS owner",
    )


def _shard(n_shards: int) -> Column:
    return pmod(col("key_high"), lit(n_shards)).alias("shard")


def _update_filter(shard: tuple, keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Update a shard's filter incrementally, or rebuild it from the exact keys if it is missing or overflows."""
    values, was_common, is_common = (
        keys[name].to_numpy() for name in ("key_low", "was_common", "is_common")
    )
    is_reusable = len(stored) > 0
    if is_reusable:
        cuckoo_filter = CuckooFilter.from_bytes(bytearray(stored["slots"][0].as_py()))
        cuckoo_filter.delete(values[was_common & ~is_common])
        is_reusable = cuckoo_filter.insert(values[is_common & ~was_common])
    if not is_reusable:
        cuckoo_filter = CuckooFilter.holding(values[is_common])
    return pa.table({"shard": [shard[0].as_py()], "slots": [cuckoo_filter.to_bytes()]})


def _probe_slice(lines: pa.Table, stored: pa.Table) -> pa.Table:
    lines = lines.drop_columns(["shard", "slice"])
    if not len(stored):
        return lines[:0]
    return lines.filter(
        CuckooFilter.from_bytes(stored["slots"][0].as_py()).may_hold(
            lines["key_low"].to_numpy()
        )
    )


def _drop_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)
