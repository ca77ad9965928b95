"""End-to-end tests for corpus queries: SQL parity, edge-case and empty inputs, and query plans."""

import re

import pytest

from ranktide import cli
from ranktide.concurrency import map_concurrently
from ranktide.llm import queries, queries_sql
from ranktide.llm.__main__ import PARSER
from tests.llm.support import make_edge_case_corpus, run_corpus_sql
from tests.support.results import assert_same_table

# Maps each query to (input table whose rows it preserves, reference SQL). Either is None if not applicable.
QUERIES = {
    queries.url_verdicts: ("pages", queries_sql.URL_RULE_MATCHES),
    queries.deduplicated_lines: ("documents", queries_sql.DEDUPLICATED_LINES),
    queries.nearest_neighbours: (None, None),
    queries.archived_pages: ("pages", queries_sql.ARCHIVED_PAGES),
    queries.near_duplicates: ("documents", None),
    queries.source_mix: ("documents", queries_sql.DOCUMENT_SIZES),
    queries.licence_findings: ("documents", None),
    queries.quality_verdicts: ("documents", queries_sql.QUALITY_STATISTICS),
    queries.packed_pieces: (None, None),
    queries.main_texts: ("pages", None),
}
QUERIES_WITHOUT_PYTHON = (
    queries.url_verdicts,
    queries.licence_findings,
    queries.quality_verdicts,
)
QUERIES_WITHOUT_SHUFFLE = (
    queries.licence_findings,
    queries.packed_pieces,
    queries.main_texts,
)


def run_queries(spark, data_dir, selected_queries=QUERIES):
    return dict(
        zip(
            selected_queries,
            map_concurrently(
                spark, lambda query: query(spark, data_dir), selected_queries
            ),
        )
    )


def assert_matches_reference_sql(spark, data_dir, query, result_df):
    expected = run_corpus_sql(spark, data_dir, QUERIES[query][1])
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)


def test_queries_match_reference_sql_on_sample_data(spark, sample_dir, subtests):
    queries_with_sql = [query for query, (_, sql) in QUERIES.items() if sql]
    for query, result_df in run_queries(spark, sample_dir, queries_with_sql).items():
        with subtests.test(query.__name__):
            assert_matches_reference_sql(spark, sample_dir, query, result_df)


def test_large_data_code_paths_handle_edge_case_rows(
    spark, odd_corpus, few_broadcasts, subtests
):
    for query, result_df in run_queries(spark, odd_corpus).items():
        with subtests.test(query.__name__):
            table_name, sql = QUERIES[query]
            row_count = result_df.toArrow().num_rows
            assert (
                row_count == len(make_edge_case_corpus()[table_name])
                if table_name
                else row_count > 0
            )
            if sql:
                assert_matches_reference_sql(spark, odd_corpus, query, result_df)


def test_empty_tables_produce_empty_results(spark, empty_corpus):
    assert [
        result_df.collect() for result_df in run_queries(spark, empty_corpus).values()
    ] == [[]] * len(QUERIES)


def test_plans_avoid_unnecessary_python_operators_and_shuffles(spark, tiny_dir, capsys):
    for query, result_df in run_queries(
        spark, tiny_dir, list({*QUERIES_WITHOUT_PYTHON, *QUERIES_WITHOUT_SHUFFLE})
    ).items():
        result_df.explain()
        plan = capsys.readouterr().out
        assert query not in QUERIES_WITHOUT_PYTHON or not re.search(
            "Python|Arrow|Pandas|ExistingRDD", plan
        )
        assert query not in QUERIES_WITHOUT_SHUFFLE or "Exchange" not in plan


def test_cli_runs_query_and_exports_result(spark, odd_corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        ["nearest_neighbours", odd_corpus, "--k", "2", "--export-dir", str(tmp_path)],
        PARSER,
    )
    assert spark.read.parquet(f"{tmp_path}/nearest_neighbours.parquet").count() == 3 * 2


def test_schema_error_lists_missing_columns(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/pages.parquet")
    with pytest.raises(ValueError, match="page_id, url, html"):
        queries.main_texts(spark, str(tmp_path))
