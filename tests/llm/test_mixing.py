"""Tests for source mixing: targets, Sainte-Laguë quotas and seeded block sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ranktide.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from ranktide.llm.queries import source_mix
from tests.llm.support import make_dataframe, with_conflicting_columns
from tests.support.results import collect_records, values
from tests.support.spark import get_executed_plan

WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus(spark, sizes_by_source, num_partitions=2):
    source_sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (n, "w " * size, "en", source) for n, (source, size) in enumerate(source_sizes)
    ]
    return make_dataframe(spark, rows, "documents", num_partitions)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    documents = make_corpus(
        spark, dict.fromkeys([None, "\U0001f600", "\uffff", "a", "Z"], [1, 1])
    )
    assert dict(
        values(assign_cyclic_weights(documents, (5, 2, 1)), "source", "weight")
    ) == {
        "Z": 5,
        "a": 2,
        "\uffff": 1,
        "\U0001f600": 5,
        None: 2,
    }


def test_redistributes_excess_until_no_source_exceeds_capacity(spark, few_broadcasts):
    # Of 1,500 words, "a" would get 750 but is capped at 100. Then "b" would get 560 but is capped at 500.
    documents = make_corpus(
        spark,
        {
            "a": [50, 0],
            "b": [250],
            "c": [100] * 3,
            None: [350],
            "unweighted": [50],
            "blank": [0],
        },
    )
    weights = make_dataframe(
        spark,
        [("a", 5.0), ("b", 2.0), ("c", 1.0), (None, 1.0), (None, 1.0), ("blank", 3.0)],
        WEIGHTS_SCHEMA,
    )
    mix = plan_mix(documents, weights, MixSettings(scale=1.5, max_passes=2))
    source_totals = mix.documents.groupBy("source", "target").agg(
        F.sum("taken").alias("taken")
    )
    assert {
        source: totals
        for source, *totals in values(source_totals, "source", "target", "taken")
    } == {
        "a": [100, 100],
        "b": [500, 500],
        "c": [300, 300],
        None: [600, 600],
        "unweighted": [0, 0],
        "blank": [0, 0],
    }


def test_shard_quotas_match_sequential_sainte_lague_allocation(spark, as_if_large):
    weights = {"a": 53.0, "b": 24.0, "c": 23.0}
    documents = make_corpus(spark, dict.fromkeys(weights, [7, 13, 30] * 6))
    settings = MixSettings(
        scale=0.3, block_words=10, min_blocks_per_source=1, blocks_per_shard=7
    )
    mix = plan_mix(
        documents, make_dataframe(spark, weights.items(), WEIGHTS_SCHEMA), settings
    )

    block_counts, quotas = Counter(), Counter()
    for position in range(27):
        next_source = max(
            weights, key=lambda source: weights[source] / (2 * block_counts[source] + 1)
        )
        block_counts[next_source] += 1
        quotas[position // 7, next_source] += 1
    assert [quotas[0, source] for source in weights] == [3, 2, 2]
    assert values(mix.shard_quotas(), "shard", "source", "n_blocks") == sorted(
        (*key, n) for key, n in quotas.items()
    )
    assert (
        values(
            mix.pieces.groupBy("source", "block").agg(F.sum("n_words").alias("n")), "n"
        )
        == [10] * 27
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample_documents(num_partitions, seed):
        documents = make_corpus(spark, {"a": range(1, 60)}, num_partitions)
        mix = plan_mix(
            documents,
            make_dataframe(spark, [("a", 1.0)], WEIGHTS_SCHEMA),
            MixSettings(scale=0.5, seed=seed),
        )
        return values(mix.documents, "doc_id", "taken")

    assert sample_documents(1, 0) == sample_documents(5, 0) != sample_documents(1, 1)


def test_upsampling_repeats_whole_rows_and_treats_duplicates_equally(spark):
    rows = [(1, "a b", "en", "rare")] * 2
    rows += [
        (None, "c d", "en", "rare"),
        (2, None, "en", "rare"),
        (3, "e " * 6, "en", "x"),
    ]
    documents = with_conflicting_columns(make_dataframe(spark, rows, "documents"))
    mixed = mix_documents(
        documents,
        make_dataframe(spark, [("rare", 9.0), ("x", 1.0)], WEIGHTS_SCHEMA),
        MixSettings(1.4, 2),
    )
    assert mixed.columns == documents.columns
    assert Counter(values(mixed, "doc_id", "text")) == {
        (1, "a b"): 4,
        (None, "c d"): 2,
        (3, "e " * 6): 1,
    }


@pytest.mark.parametrize("scale", [0.002, 0.4, 1.7, 3.0])
def test_row_repetitions_match_mix_plan_without_shuffling_text(
    spark, few_broadcasts, capsys, scale
):
    documents = make_corpus(
        spark, {"a": range(70), None: range(0, 90, 3), "b": [400, 1], "unweighted": [5]}
    )
    weights = make_dataframe(
        spark, [("a", 5.0), (None, 2.0), ("b", 1.0)], WEIGHTS_SCHEMA
    )
    settings = MixSettings(scale, 3)
    planned = values(
        plan_mix(documents, weights, settings).documents.filter("size > 0"),
        "doc_id",
        "taken",
        "size",
    )
    expected = [
        doc_id
        for doc_id, sampled_words, size in planned
        for _ in range((2 * sampled_words + size) // (2 * size))
    ]

    mixed = mix_documents(documents, weights, settings)
    assert values(mixed, "doc_id") == expected
    plan = get_executed_plan(mixed, capsys)
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


def test_mixes_correctly_when_source_count_exceeds_broadcast_limit(
    spark, few_broadcasts
):
    documents = make_corpus(
        spark, {"hot": [4] * 40} | {f"s{n}": [4] * 5 for n in range(8)}
    )
    mixed = mix_documents(
        documents, assign_cyclic_weights(documents, [1]), MixSettings(1.25, 2)
    )
    assert Counter(values(mixed, "source")) == {"hot": 20} | {
        f"s{n}": 10 for n in range(8)
    }


def test_every_sample_source_meets_target_within_tolerance(spark, tiny_dir):
    rows = collect_records(source_mix(spark, tiny_dir))
    targets = {row["source"]: row["target"] for row in rows}
    sampled_words = Counter()
    for row in rows:
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    assert dict(sampled_words) == pytest.approx(targets, rel=0.005)
