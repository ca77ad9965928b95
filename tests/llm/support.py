"""Small synthetic corpus tables for tests."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row_key document count size vector shard positions template host fingerprint payload passes".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in on st".split()


def make_dataframe(spark, rows, schema, num_partitions=2):
    """Create a DataFrame from tuples, filling missing trailing values with null."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema).coalesce(num_partitions)


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.selectExpr(
        "*", *[f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
    )


def generate_prose(seed, num_words=80):
    """Generate sentences of synthetic words with no repeated 5-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def make_edge_case_corpus():
    """Return corpus tables with nulls in every column, blank and very long texts, and duplicate texts and rows."""
    shared_line = "This Line Is Shared By Many Of The Documents Here"
    documents = [
        (
            n,
            f"{generate_prose(n)}\n{shared_line}" if n % 3 else generate_prose(n),
            "en",
            f"s{n % 4}",
        )
        for n in range(60)
    ]
    documents += [(60 + n, generate_prose("copy"), "en", "s0") for n in range(30)]
    documents += [
        *[
            (100, None, "en", "s0"),
            (101, "", None, None),
            (102, " \t\n\x0b\r\n", "en", "é"),
        ],
        (103, "two words", "de", "Z"),
        *[(104, generate_prose(104), "en", "s1")] * 2,
        (104, generate_prose("same id, other text"), "en", "s1"),
        (None, f"{generate_prose(105)}\n\t {shared_line.upper()} \r", None, "s2"),
        (None, None, None, None),
        (
            -5,
            "\n".join(generate_prose(f"long {n}", 500) for n in range(60)),
            "en",
            None,
        ),
        (
            106,
            "É É É É É É É\u00a0É é # <b> \U0001f600\nsame line\nsame line\n \n \n<|endoftext|>",
            "fr",
            "s3",
        ),
    ]
    article = f"<nav>Menu</nav><article><p>{generate_prose('page', 300)}</p></article>"
    pages = [(n, f"https://www.example.com/en/{n}", article) for n in range(8)]
    pages += [
        *[
            (7, "HTTP://Sub.EXAMPLE.com/en/x?y=/z", article),
            (None, "http://example.com", article),
        ],
        *[
            (9, None, None),
            (10, "", ""),
            (11, "no-scheme.net/es/", "é" * 500),
            (12, "x://a.net/es/#f", "é" * 500),
        ],
        *[
            (13, "http://a.net:80/fr/\r\nWARC-Type: x", "x" * 999),
            (14, "http://internet/fr/", "x" * 999),
        ]
        * 2,
        (15, "http://É.com/?u=http://b.net/es/", "<p>" + "long " * 200_000),
    ]
    embeddings = [(n, [n % 5 - 2.5, n % 7 - 3.0, 1.0]) for n in range(45)]
    embeddings += [
        (60, None),
        (80, [0.0, 0.0, 0.0]),
        (100, [1.0, None, 1.0]),
        (None, [9.0, 9.0, 9.0]),
    ]
    return {"documents": documents, "pages": pages, "embeddings": embeddings}


def write_corpus(spark, data_dir, **tables):
    """Write the corpus tables as Parquet and return their directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        with_conflicting_columns(
            make_dataframe(spark, tables.get(name, []), name)
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def run_corpus_sql(spark, data_dir, query):
    """Run a DuckDB query against the corpus tables in `data_dir` and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            files = spark.read.parquet(f"{data_dir}/{name}.parquet").inputFiles()
            connection.read_parquet(
                [file.removeprefix("file://") for file in files]
            ).create_view(name)
        return connection.sql(query).to_arrow_table()
