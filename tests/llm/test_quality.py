"""Tests for text statistics, robust estimation and quality filtering."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from ranktide.llm.quality import drop_low_quality, judge_quality, text_statistics
from ranktide.llm.queries import quality_verdicts
from ranktide.llm.robust_estimates import chi_square_quantile, fit_cohorts
from tests.llm.support import make_dataframe, generate_prose, with_conflicting_columns
from tests.support.results import collect_records, values
from tests.support.spark import get_executed_plan


def test_text_statistics_match_manual_counts(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n\t\n \n": (0, 0, 0, 0, 0),
        "a\u00a0b <\U0001f600>\nx\nx\nx \nx": (6, 10, 2, 2, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e f x a b c d e f y b c d e f": (19, 19, 0, 0, 17),
        "ab c d e f a bc d e f": (10, 12, 0, 0, 0),
    }
    stats_df = make_dataframe(spark, enumerate(expected), "documents").select(
        "doc_id", text_statistics(col("text")).alias("of")
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert values(
        stats_df.select("doc_id", "of.*"), *stat_columns, order=["doc_id"]
    ) == list(expected.values())


def test_chi_square_quantiles_approximate_reference_values():
    assert [
        chi_square_quantile(0.975, 2),
        chi_square_quantile(0.999, 8),
    ] == pytest.approx([7.378, 26.124], rel=0.01)


def test_cohort_estimates_are_robust_to_one_third_outliers(spark, few_broadcasts):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8, 0.0], [0.8, 1.0, 0.2], [0.0, 0.2, 0.5]])
    rows = [("too small", [0.0, 0.0, 0.0])] * 9
    for cohort, centre in (("a", 0), ("b", 5)):
        inliers = rng.multivariate_normal([centre] * 3, covariance, 3000)
        # Multivariate outliers: each component is plausible on its own, but the combination is not.
        outliers = rng.normal([centre + 2.2, centre - 2.2, centre], 0.3, (1400, 3))
        rows += [(cohort, vector) for vector in np.vstack([inliers, outliers]).tolist()]
    vectors_df = make_dataframe(spark, rows, "cohort string, vector array<double>")
    models = collect_records(
        fit_cohorts(vectors_df, min_spreads=[0.05] * 3, support=0.6, min_size=10),
        "cohort",
    )

    assert [model["cohort"] for model in models] == ["a", "b"]
    for model, centre in zip(models, (0, 5)):
        estimated_covariance = np.linalg.inv(np.reshape(model["precision"], (3, 3)))
        assert model["centre"] == pytest.approx([centre] * 3, abs=0.07)
        assert estimated_covariance == pytest.approx(covariance, abs=0.1)
        assert model["log_det"] == pytest.approx(
            np.linalg.slogdet(estimated_covariance)[1]
        )


def test_quality_baseline_is_per_source_and_ignores_duplicates(spark):
    def generate_table_text(seed):
        return generate_prose(seed).replace(" ", " | ")

    rows = [(n, generate_prose(n), "en", "news") for n in range(70)] + [
        (100 + n, generate_table_text(n), "en", "tables") for n in range(55)
    ]
    rows += [(200, generate_table_text("copied"), "en", "news")] * 150
    rows += [(300 + n, generate_prose(300 + n), "en", f"blog {n}") for n in range(40)]
    rows += [
        (400, generate_prose(400).upper(), "en", None),
        (401, generate_prose(401), None, None),
    ]
    rows += [(402, generate_prose(402, 20_000), "en", "news")]
    verdicts_df = judge_quality(make_dataframe(spark, rows, "documents"))
    verdicts = {
        doc_id: rest
        for doc_id, *rest in values(verdicts_df, "doc_id", "compared_with", "kept")
    }

    assert {doc_id for doc_id, (_, is_kept) in verdicts.items() if not is_kept} == {
        200,
        400,
    }
    assert [verdicts[n][0] for n in (0, 100, 300, 400, 401)] == [
        "source",
        "source",
        "language",
        "language",
        "corpus",
    ]


def test_small_corpus_falls_back_to_fixed_rules_and_preserves_columns(spark):
    ten_word_text = generate_prose(1, 10)
    repetitive_text = "a b c d e " + generate_prose(2, 40) + " a b c d e"
    rows = [
        (1, ten_word_text),
        (1, ten_word_text),
        (1, generate_prose(1, 9)),
        (None, repetitive_text),
        (None, repetitive_text.replace(". ", "", 1)),
        (2, None),
    ]
    documents_df = with_conflicting_columns(make_dataframe(spark, rows, "documents"))
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert values(filtered_df, "doc_id", "text") == [
        (None, repetitive_text),
        (1, ten_word_text),
        (1, ten_word_text),
    ]


def test_drops_outliers_without_shuffling_text_and_preserves_extra_columns(
    spark, few_broadcasts, capsys
):
    rows = [(n, generate_prose(n), "en", "a") for n in range(60)] + [
        (60, generate_prose(60).replace(" ", "$$$ "), "en", "a")
    ]
    extra_columns = (
        "1 AS twice",
        "'two' AS twice",
        "NULL AS nothing",
        "map('k', array(3)) AS `a.b c`",
        "false AS kept",
    )
    documents_df = make_dataframe(spark, rows, "documents").selectExpr(
        "*", *extra_columns
    )
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert sorted(filtered_df.collect()) == sorted(
        documents_df.filter("doc_id < 60").collect()
    )
    plan = get_executed_plan(filtered_df, capsys)
    assert "BroadcastHashJoin" in plan and "ShuffleQueryStage" not in plan


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    labelled_df = quality_verdicts(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates_df = (
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")).alias("kept"))
    )
    junk_pass_rate, clean_pass_rate = values(pass_rates_df, "kept", order=["quality"])
    assert junk_pass_rate <= 0.05 and clean_pass_rate >= 0.99
