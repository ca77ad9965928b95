"""Tests for tokenisation and sequence packing into length tiers and balanced training steps."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ranktide.llm.packing import (
    Document,
    PackSettings,
    pack_windows,
    pack_documents,
    explode_segments,
)
from ranktide.llm.queries import default_tokenizer_file
from ranktide.llm.tokenizing import TextEncoder
from tests.llm.support import (
    make_dataframe,
    make_edge_case_corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.results import collect_records


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder(spark, default_tokenizer_file())


def get_packed_windows(lengths, **options):
    pool = [Document(n, n, np.zeros(length)) for n, length in enumerate(lengths)]
    windows = pack_windows(pool, PackSettings(tiers=(4, 16), **options))
    return [
        (
            tier,
            [(document.doc_id, start, length) for document, start, length in segments],
        )
        for tier, segments in windows
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([" ", "  ", "\n", "'s", "'LL", "<|endoftext|>", "12"])
        | st.text()
    ).map("".join)
)
def test_encoder_matches_tokenizers_library(encoder, plain_ids, text):
    assert [token_id for ids in encoder.encode(text) for token_id in ids] == plain_ids(
        text
    )


def test_encoder_handles_very_long_texts_and_other_tokenizer_types(
    spark, encoder, plain_ids
):
    for text in (
        generate_prose(1, 40_000).replace(". ", ".  \n\n"),
        " " * 1_500_000 + "x y",
        "ab" * 80_000,
    ):
        assert np.concatenate(list(encoder.encode(text))).tolist() == plain_ids(text)
    word_bpe_path = str(Path(default_tokenizer_file()).with_name("word_bpe_49k.json"))
    (ids,) = TextEncoder(spark, word_bpe_path).encode("Two  Words")
    assert (
        ids.tolist()
        == Tokenizer.from_file(word_bpe_path)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )


def test_long_windows_are_filled_from_same_tier_before_shorter_tiers():
    lengths = [25, 5, 2, 4, 3, 14, 3]
    assert get_packed_windows(lengths, cut_to_fill=False) == [
        (16, [(0, 0, 16)]),
        (16, [(5, 0, 14), (2, 0, 2)]),
        (16, [(0, 16, 9), (1, 0, 5)]),
        *[(4, [(3, 0, 4)]), (4, [(6, 0, 3)]), (4, [(4, 0, 3)])],
    ]
    assert get_packed_windows(lengths)[2:] == [
        (16, [(0, 16, 9), (1, 0, 5), (6, 0, 2)]),
        *[(4, [(3, 0, 4)]), (4, [(4, 0, 3), (6, 2, 1)])],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 60)))
def test_every_token_is_packed_once_and_only_last_window_needs_padding(lengths):
    windows = get_packed_windows(lengths)
    tokens = [
        (doc_id, start + i)
        for _, segments in windows
        for doc_id, start, length in segments
        for i in range(length)
    ]
    padding = [
        tier - sum(length for *_, length in segments) for tier, segments in windows
    ]
    assert sorted(tokens) == [
        (doc_id, i) for doc_id, length in enumerate(lengths) for i in range(length)
    ]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0


def test_edge_case_documents_can_be_reconstructed_from_segments(spark, plain_ids):
    rows = make_edge_case_corpus()["documents"]
    documents = with_conflicting_columns(make_dataframe(spark, rows, "documents"))
    sequences = pack_documents(
        documents, default_tokenizer_file(), PackSettings(pool_tokens=5000)
    )
    segments = collect_records(explode_segments(sequences), "doc_number", "start")

    reconstructed = defaultdict(list)
    sequence_lengths = Counter()
    for segment in segments:
        ids = reconstructed[
            segment["doc_id"], segment["doc_tokens"], segment["doc_number"]
        ]
        assert (segment["start"], segment["ids_crc32"]) == (
            len(ids),
            zlib.crc32(segment["token_ids"]),
        )
        ids += np.frombuffer(segment["token_ids"], "<u4").tolist()
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert (
            segment["offset"]
            == sequence_lengths[segment["sequence_id"]]
            <= segment["tier"] - segment["length"]
        )
        sequence_lengths[segment["sequence_id"]] += segment["length"]
    expected = Counter(
        (doc_id, len(plain_ids(text)) + 1, *plain_ids(text), 0)
        for doc_id, text, *_ in rows
    )
    assert (
        Counter(
            (doc_id, num_tokens, *ids)
            for (doc_id, num_tokens, _), ids in reconstructed.items()
        )
        == expected
    )


def test_steps_have_single_tier_equal_token_counts_and_balanced_ranks(
    spark, sample_dir
):
    sequences = collect_records(
        pack_documents(
            spark.read.parquet(f"{sample_dir}/documents.parquet"),
            default_tokenizer_file(),
        )
    )
    costs = defaultdict(Counter)
    token_counts = defaultdict(Counter)
    tiers = defaultdict(set)
    for row in sequences:
        costs[row["step"]][row["rank"]] += sum(
            segment["length"] ** 2 for segment in row["pieces"]
        )
        token_counts[row["step"]][row["rank"]] += row["tier"]
        tiers[row["step"]].add(row["tier"])
    complete_steps = [
        step
        for step, per_rank in token_counts.items()
        if list(per_rank.values()) == [4096] * 8
    ]

    assert (
        all(len(step_tiers) == 1 for step_tiers in tiers.values())
        and len({row["tier"] for row in sequences}) > 1
    )
    assert len(token_counts) - len(complete_steps) <= 4
    assert all(
        max(costs[step].values()) < 1.1 * min(costs[step].values())
        for step in complete_steps
    )
    assert sum(len(row["token_ids"]) / 4 for row in sequences) > 0.999 * sum(
        row["tier"] for row in sequences
    )


def test_tiers_must_be_ascending():
    with pytest.raises(ValueError, match="ascending"):
        PackSettings(tiers=(512, 128))
