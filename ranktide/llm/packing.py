"""Pack documents into training sequences of several context lengths, or tiers (based on Yao et al., 2025).

1. A document longer than the largest tier is split into full windows of that tier. The remainder, like any shorter
   document, is routed to the smallest tier that fits it.
2. Tiers are packed from largest to smallest, longest documents first.
3. Any space that a tier's own documents leave in a window is filled from the shorter tiers.
4. Each tier's sequences are grouped into steps with equal token counts, then assigned to the ranks of a step so that
   attention cost is roughly balanced.

Each task tokenises and packs its partition's documents in pools of bounded size. There is no shuffle or key skew, and
a failed task recovers by rereading its partition.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, expr, inline

from ranktide.llm.batches import map_records
from ranktide.llm.expressions import encode_utf8
from ranktide.llm.tokenizing import TextEncoder

ID_BYTES = 4

_SEQUENCE_SCHEMA = (
    "sequence_id bigint, tier int, step bigint, rank int, token_ids binary, pieces array<struct<"
    "doc_id bigint, doc_number bigint, doc_tokens bigint, start bigint, length bigint, offset bigint>>"
)


@dataclass(frozen=True)
class PackSettings:
    """Settings for sequence packing and training step layout."""

    # Context lengths in ascending order.
    tiers: tuple[int, ...] = (128, 256, 512, 1024)
    # End-of-document token id, appended to every document.
    end_id: int = 0
    # Whether to split a document to fill space that no whole document fits. Otherwise the space is left as padding.
    cut_to_fill: bool = True
    # In each step, every rank gets as many sequences of one tier as fit in ``tokens_per_rank``.
    ranks: int = 8
    tokens_per_rank: int = 4096
    # Number of tokens that a task packs at a time. Larger pools find more exact fits but need more memory.
    pool_tokens: int = 4_000_000

    def __post_init__(self):
        if not self.tiers or any(
            shorter >= longer for shorter, longer in pairwise((0, *self.tiers))
        ):
            raise ValueError("The tiers must be positive and ascending.")
        if self.ranks < 1 or self.tokens_per_rank < self.tiers[-1]:
            raise ValueError(
                "A step needs at least one rank, with room for a sequence of the largest tier."
            )


class Document(NamedTuple):
    """One input row with its token ids."""

    doc_id: int | None
    number: int
    ids: np.ndarray


class Segment(NamedTuple):
    """A contiguous span of a document's tokens."""

    document: Document
    start: int
    length: int


def pack_documents(
    documents: DataFrame, tokenizer_file: str, settings: PackSettings = PackSettings()
) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into one row per sequence, with every token in exactly one sequence.

    Each row has a ``sequence_id``, the ``tier`` to pad it to, its ``step`` and ``rank``, its unpadded ``token_ids``
    as little-endian 32-bit integers, and its document segments in ``pieces``. Sequence and step ids are unique but
    not consecutive. With ``cut_to_fill``, only the last sequence of a pool can need padding. Only a partition's last
    step of each tier can be incomplete.

    Null or empty text produces only the end-of-document token. Every row is packed, even with a null or duplicate id;
    a segment's ``doc_number`` distinguishes such rows. Documents of equal length are packed in LIFO order, and no
    document is truncated. Empty input produces no sequences. Other columns are ignored.

    The result depends on partitioning and row order, so it is reproducible for a stored table.
    """
    encoder = TextEncoder(documents.sparkSession, tokenizer_file)
    end_token = np.array([settings.end_id], np.uint32)

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        first_id = TaskContext.get().partitionId() << 32
        tokenised = (
            Document(
                doc_id,
                doc_number,
                np.concatenate(
                    [*encoder.encode(text.decode(errors="replace")), end_token],
                    dtype="<u4",
                ),
            )
            for doc_number, (doc_id, text) in enumerate(rows, first_id)
        )
        sequence_ids = count(first_id)
        for step, (tier, windows) in enumerate(
            _group_into_steps(_iter_pools(tokenised, settings.pool_tokens), settings),
            first_id,
        ):
            for rank, segments in zip(assign_ranks(windows, settings.ranks), windows):
                yield next(sequence_ids), tier, step, rank, *_serialize_segments(
                    segments
                )

    texts = documents.select(
        col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    return map_records(texts, pack_partition, _SEQUENCE_SCHEMA)


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per segment, with its own ``token_ids`` and their CRC-32."""
    segments = sequences.select(
        "sequence_id", "tier", "step", "rank", "token_ids", inline("pieces")
    )
    segment_tokens = expr(
        f"substring(token_ids, int(offset) * {ID_BYTES} + 1, int(length) * {ID_BYTES})"
    )
    return segments.select(
        *(
            "doc_id",
            "start",
            "length",
            crc32(segment_tokens).alias("ids_crc32"),
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        *("tier", "step", "rank", "doc_number", segment_tokens.alias("token_ids")),
    )


def pack_windows(
    pool: Iterable[Document], settings: PackSettings
) -> Iterator[tuple[int, list[Segment]]]:
    """Pack a pool of documents into context windows, yielding each window's tier and segments."""
    max_tier = settings.tiers[-1]
    pending = _SegmentsByLength()
    for document in pool:
        num_full_windows, remainder = divmod(len(document.ids), max_tier)
        yield from (
            (max_tier, [Segment(document, i * max_tier, max_tier)])
            for i in range(num_full_windows)
        )
        if remainder:
            pending.add(Segment(document, num_full_windows * max_tier, remainder))
    # Taking the longest segment that fits prefers the window's own tier, then falls back to the next shorter one.
    while first_segment := pending.take_longest(max_tier):
        tier = settings.tiers[bisect_left(settings.tiers, first_segment.length)]
        segments = [first_segment]
        free_space = tier - first_segment.length
        while free_space and (
            segment := pending.take_longest(free_space)
            or settings.cut_to_fill
            and pending.cut_shortest(free_space)
        ):
            segments.append(segment)
            free_space -= segment.length
        yield tier, segments


def attention_cost(pieces: Sequence[Segment]) -> int:
    """Return the attention cost of a sequence in which tokens attend only within their own segment."""
    return sum(segment.length**2 for segment in pieces)


def assign_ranks(windows: Sequence[Sequence[Segment]], num_ranks: int) -> Iterator[int]:
    """Yield a rank for each window, least loaded first in each round. Expects windows sorted by descending cost."""
    loads = [0] * num_ranks
    for start in range(0, len(windows), num_ranks):
        for rank, segments in zip(
            sorted(range(num_ranks), key=loads.__getitem__),
            windows[start : start + num_ranks],
        ):
            loads[rank] += attention_cost(segments)
            yield rank


class _SegmentsByLength:
    """Segments not yet assigned to a window, indexed by length."""

    def __init__(self):
        self._stacks: dict[int, list[Segment]] = {}
        self._lengths: list[int] = []

    def add(self, segment: Segment) -> None:
        if segment.length not in self._stacks:
            insort(self._lengths, segment.length)
        self._stacks.setdefault(segment.length, []).append(segment)

    def take_longest(self, max_length: int) -> Segment | None:
        upper_bound = bisect_right(self._lengths, max_length)
        return self._take(upper_bound - 1) if upper_bound else None

    def cut_shortest(self, length: int) -> Segment | None:
        """Return the first ``length`` tokens of the shortest segment, which must be longer, and requeue the rest."""
        if not self._lengths:
            return None
        document, start, full_length = self._take(0)
        self.add(Segment(document, start + length, full_length - length))
        return Segment(document, start, length)

    def _take(self, index: int) -> Segment:
        stack = self._stacks[self._lengths[index]]
        if len(stack) == 1:
            del self._stacks[self._lengths.pop(index)]
        return stack.pop()


def _iter_pools(
    documents: Iterable[Document], pool_tokens: int
) -> Iterator[list[Document]]:
    pool, num_tokens = [], 0
    for document in documents:
        pool.append(document)
        num_tokens += len(document.ids)
        if num_tokens >= pool_tokens:
            yield pool
            pool, num_tokens = [], 0
    yield pool


def _group_into_steps(
    pools: Iterable[list[Document]], settings: PackSettings
) -> Iterator[tuple[int, list[list[Segment]]]]:
    """Group windows of the same tier and similar cost into steps. Leftover windows carry over to the next pool."""
    pending_by_tier: dict[int, list[list[Segment]]] = {
        tier: [] for tier in settings.tiers
    }
    for pool in pools:
        for tier, segments in pack_windows(pool, settings):
            pending_by_tier[tier].append(segments)
        for tier, windows in pending_by_tier.items():
            windows.sort(key=attention_cost, reverse=True)
            batch_size = settings.ranks * (settings.tokens_per_rank // tier)
            num_batched = len(windows) - len(windows) % batch_size
            yield from (
                (tier, windows[start : start + batch_size])
                for start in range(0, num_batched, batch_size)
            )
            del windows[:num_batched]
    yield from ((tier, windows) for tier, windows in pending_by_tier.items() if windows)


def _serialize_segments(pieces: Sequence[Segment]) -> tuple[bytes, list[tuple]]:
    metadata, offset = [], 0
    for document, start, length in pieces:
        metadata.append(
            (document.doc_id, document.number, len(document.ids), start, length, offset)
        )
        offset += length
    return (
        b"".join(
            document.ids[start : start + length] for document, start, length in pieces
        ),
        metadata,
    )
