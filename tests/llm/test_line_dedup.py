"""Tests for cuckoo filters and the line deduplication index."""

from dataclasses import replace

import numpy as np
import pytest

from ranktide.llm.cuckoo import CuckooFilter
from ranktide.llm.line_dedup import LineIndex, LineDedupSettings, deduplicate_lines
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_dataframe,
    with_conflicting_columns,
)
from tests.support.results import collect_records, values

TEXTS_SCHEMA = "doc_id bigint, text string"
LOW_THRESHOLD_SETTINGS = LineDedupSettings(min_chars=4, min_documents=3)


def random_keys(count, seed):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def collect_kept_texts(df):
    return values(df, "kept_text", order=["doc_id", "text"])


def summarise_index(index):
    """Return the index's reference rows, count rows and the number of fingerprints in its filters."""
    num_fingerprints = sum(
        np.count_nonzero(CuckooFilter.from_bytes(slots).slots)
        for slots in values(index.filters, "slots")
    )
    return (
        collect_records(index.references, *index.references.columns),
        collect_records(index.counts, "key_high"),
        num_fingerprints,
    )


def test_filter_finds_all_keys_with_few_false_positives_and_supports_deletion():
    keys = random_keys(20_000, 0)
    cuckoo = CuckooFilter.from_bytes(bytearray(CuckooFilter.holding(keys).to_bytes()))
    assert (
        cuckoo.may_hold(keys).all()
        and cuckoo.may_hold(random_keys(200_000, 1)).mean() < 3e-4
    )
    cuckoo.delete(keys[:10_000])
    assert (
        cuckoo.may_hold(keys[10_000:]).all()
        and cuckoo.may_hold(keys[:10_000]).sum() < 5
    )


def test_filter_supports_high_load_factor_and_reports_overflow():
    cuckoo = CuckooFilter(np.zeros((256, 4), "<u2"))
    keys = random_keys(1100, 2)
    assert cuckoo.insert(keys[:930]) and cuckoo.may_hold(keys[:930]).all()
    assert not cuckoo.insert(keys[930:])


def test_keeps_common_lines_only_in_document_with_largest_id(spark):
    documents = [
        (1, "Shared\nown one\n shared\t\nabc\nrare\nÉTÉS"),
        (2, "SHARED\r\nabc\nrare\nétés"),
        (3, "shared"),
        (9, "shared\nabc\nshared\nétés\n"),
        (4, None),
        (5, ""),
    ]
    result = deduplicate_lines(
        with_conflicting_columns(make_dataframe(spark, documents, TEXTS_SCHEMA)),
        LOW_THRESHOLD_SETTINGS,
    )
    assert values(
        result, "doc_id", "n_lines", "dropped_lines", "kept_text", order=["doc_id"]
    ) == [
        (1, 6, [0, 2], "own one\nabc\nrare\nÉTÉS"),
        (2, 4, [0], "abc\nrare\nétés"),
        (3, 1, [0], ""),
        (4, 1, [], ""),
        (5, 1, [], ""),
        (9, 5, [], "shared\nabc\nshared\nétés\n"),
    ]
    assert set(values(result, *CONFLICTING_COLUMN_NAMES)) == {
        ("extra",) * len(CONFLICTING_COLUMN_NAMES)
    }


def test_duplicate_ids_count_as_one_document_and_null_id_ranks_lowest(spark):
    documents = [
        (1, "twice\nthrice"),
        (1, "twice\nthrice"),
        (1, "twice"),
        (2, "twice\nthrice"),
        (None, "thrice\nééé"),
    ]
    result = deduplicate_lines(
        make_dataframe(spark, documents, TEXTS_SCHEMA), LOW_THRESHOLD_SETTINGS
    )
    assert collect_kept_texts(result) == [
        "ééé",
        "twice",
        "twice",
        "twice",
        "twice\nthrice",
    ]


def test_removing_added_documents_restores_index(spark, tmp_path):
    first_batch = make_dataframe(
        spark,
        [(1, "banner\nfooter"), (2, "banner\nfooter"), (3, "footer\nthree")],
        TEXTS_SCHEMA,
    )
    second_batch = make_dataframe(spark, [(7, "banner\nfooter\nseven")], TEXTS_SCHEMA)
    initial_index = LineIndex.empty(spark, LOW_THRESHOLD_SETTINGS).add(first_batch)
    assert collect_kept_texts(initial_index.clean(first_batch)) == [
        "banner",
        "banner",
        "footer\nthree",
    ]

    initial_index.save(f"{tmp_path}/index")
    updated_index = LineIndex.load(spark, f"{tmp_path}/index").add(second_batch)
    assert collect_kept_texts(updated_index.clean(first_batch)) == ["", "", "three"]
    assert summarise_index(updated_index.add(second_batch)) == summarise_index(
        updated_index
    )

    reverted_index = updated_index.remove(
        make_dataframe(spark, [(7,), (7,), (404,)], TEXTS_SCHEMA)
    )
    assert summarise_index(reverted_index) == summarise_index(initial_index)
    assert collect_kept_texts(reverted_index.clean(first_batch)) == [
        "banner",
        "banner",
        "footer\nthree",
    ]
    assert summarise_index(reverted_index.remove(first_batch)) == ([], [], 0)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_growing_index_is_resharded_and_handles_hot_key(
    spark, few_broadcasts, max_broadcast_bytes
):
    documents = [(n, f"hot line\nline {n // 3}\nown {n}") for n in range(120)]
    index = LineIndex.empty(
        spark,
        LineDedupSettings(4, 3, shard_rows=16, max_broadcast_bytes=max_broadcast_bytes),
    )
    for batch in (documents[:3], documents[3:42], documents[42:]):
        index = index.add(make_dataframe(spark, batch, TEXTS_SCHEMA))
    expected = [
        ("hot line\n" * (n == 119)) + (f"line {n // 3}\n" * (n % 3 == 2)) + f"own {n}"
        for n in range(120)
    ]
    assert index.shards == 4 and summarise_index(index)[2] == 41
    assert (
        collect_kept_texts(index.clean(make_dataframe(spark, documents, TEXTS_SCHEMA)))
        == expected
    )


def test_cleaning_avoids_shuffle_when_common_keys_fit_in_broadcast(
    spark, few_broadcasts, capsys
):
    result = deduplicate_lines(
        make_dataframe(
            spark, [(n, f"own {n}\nline {n // 3}") for n in range(30)], TEXTS_SCHEMA
        ),
        LOW_THRESHOLD_SETTINGS,
    )
    result.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_kept_texts(result) == [
        f"own {n}" + f"\nline {n // 3}" * (n % 3 == 2) for n in range(30)
    ]


def test_cleaning_result_is_independent_of_broadcast_threshold(spark, few_broadcasts):
    rows = [(n, f"line {n // 3}\nown {n}\n LINE {n // 3}") for n in range(9)] * 2 + [
        (None, "line 0"),
        (20, None),
    ]
    documents = with_conflicting_columns(make_dataframe(spark, rows, TEXTS_SCHEMA))
    index = LineIndex.empty(spark, LOW_THRESHOLD_SETTINGS).add(documents)
    filter_bytes = sum(map(len, values(index.filters, "slots")))
    expected = [
        [0],
        *[[] if n % 3 == 2 else [0, 2] for n in range(9) for _ in range(2)],
        [],
    ]
    for threshold in (0, filter_bytes, 1 << 20):
        cleaned = replace(
            index,
            settings=replace(LOW_THRESHOLD_SETTINGS, max_broadcast_bytes=threshold),
        ).clean(documents)
        assert values(cleaned, "dropped_lines", order=["doc_id"]) == expected
