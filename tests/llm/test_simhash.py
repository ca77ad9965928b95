"""Test SimHash fingerprints, the Gray-order index and connected components against brute-force references."""

import random
import re
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from ranktide.llm import simhash, tables
from ranktide.llm.components import EDGE_SCHEMA, connected_components
from ranktide.llm.gray_index import find_hamming_pairs, gray_rank
from ranktide.llm.queries import near_duplicates
from ranktide.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    fingerprint_documents,
    group_fingerprints,
)
from tests.llm.support import (
    make_dataframe,
    make_edge_case_corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.results import values


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_reference_components(fingerprints, max_distance):
    """Label each fingerprint with the smallest index in its connected component."""
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance and labels[
            a
        ] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def generate_clustered_fingerprints(seed, count):
    """Generate chains and dense clusters of fingerprints using random walks of bit flips."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([0, 1, 2, 3, 3, 4, 5, 30]))
        )
        fingerprints.append(rng.choice(fingerprints[-3:]) ^ flip_mask)
    return fingerprints[:count]


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ ranks >> 1) == ranks).all()


@settings(deadline=None, database=None)
@given(st.integers(), st.integers(1, 70), st.integers(0, 8))
def test_hamming_pairs_match_brute_force_within_each_bucket(seed, count, max_distance):
    fingerprints = generate_clustered_fingerprints(seed, count)
    buckets = np.arange(count) % 7 // 5
    pair_batches = find_hamming_pairs(
        np.array(fingerprints, np.uint64), buckets, max_distance
    )
    assert sorted(
        tuple(sorted(pair)) for batch in pair_batches for pair in zip(*batch)
    ) == [
        (a, b)
        for a, b in combinations(range(count), 2)
        if buckets[a] == buckets[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_connected_components_handles_long_chains_and_hubs(
    spark, as_if_large, few_broadcasts
):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, spoke) for spoke in range(1000, 1200)),
        (7000, 7000),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 1000) for node in [*range(1001, 1200), 1500]
    ]
    assert (
        values(
            connected_components(make_dataframe(spark, edges, EDGE_SCHEMA)),
            "node",
            "parent",
        )
        == expected
    )


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [text for _, text, *_ in make_edge_case_corpus()["documents"][-13:]] + [
        "ONE",
        "a b c",
        generate_prose("long", 400_000),
    ]
    actual = values(
        fingerprint_documents(make_dataframe(spark, enumerate(texts), "documents")),
        "fingerprint",
        order=["doc_id"],
    )
    assert [value % 2**64 for value in actual] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(3, 12), (0, 100), (5, 1000)]
)
def test_grouping_is_exact_when_oversized_buckets_are_split(
    spark, few_broadcasts, max_distance, bucket_rows
):
    fingerprints = generate_clustered_fingerprints(1, 300) + [
        bits << 20 for bits in range(0, 4096, 37)
    ]
    rows = zip(
        map(str, range(len(fingerprints))),
        range(len(fingerprints)),
        np.array(fingerprints, np.uint64).view(np.int64).tolist(),
    )
    fingerprints_df = make_dataframe(
        spark, rows, "row_key string, doc_id bigint, fingerprint bigint"
    )
    groups_df = group_fingerprints(
        fingerprints_df,
        SimHashSettings(max_distance=max_distance, bucket_rows=bucket_rows),
    )
    assert values(
        groups_df, "component_id", order=["doc_id"]
    ) == compute_reference_components(fingerprints, max_distance)


def test_near_duplicates_match_brute_force_on_sample_data(spark, sample_dir):
    doc_ids, texts = zip(
        *values(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = [
        (doc_id, f"{bits:016x}", doc_ids[root])
        for doc_id, bits, root in zip(
            doc_ids, fingerprints, compute_reference_components(fingerprints, 3)
        )
    ]
    assert (
        values(
            near_duplicates(spark, sample_dir), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_prose(1, 2000)
    rows = [(5, text, "en"), (5, text, "de"), (8, text.upper() + " more"), (None, text)]
    rows += [(None, generate_prose(2)), (3, ""), (4, None)]
    documents_df = with_conflicting_columns(make_dataframe(spark, rows, "documents"))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert values(deduplicated_df, "doc_id", "text", "lang") == [
        (None, generate_prose(2), None),
        (3, "", None),
        (5, text, "de"),
    ]


def test_unique_documents_bypass_join(spark, few_broadcasts):
    documents_df = make_dataframe(
        spark, [(n, generate_prose(n % 295)) for n in range(300)], "documents"
    )
    with patch.object(simhash, "join_results", wraps=simhash.join_results) as join_spy:
        assert values(drop_near_duplicates(documents_df), "doc_id") == list(range(295))
    assert 10 <= join_spy.call_args.args[0].count() < 20


def test_saturated_bloom_filter_does_not_lose_documents(spark, monkeypatch):
    monkeypatch.setattr(tables, "_MAX_WORDS", 1)
    documents_df = make_dataframe(
        spark, [(n, generate_prose(n % 100)) for n in range(150)], "documents"
    )
    assert values(drop_near_duplicates(documents_df), "doc_id") == list(range(100))
