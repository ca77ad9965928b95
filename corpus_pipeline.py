"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output, and the data directory. All stages but the last return only
the columns of the ``documents`` table. Each stage processes the full text, and returns an empty DataFrame for empty
input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from ranktide.llm.line_dedup import deduplicate_lines
from ranktide.llm.mixing import assign_cyclic_weights, mix_documents
from ranktide.llm.packing import pack_documents, explode_segments
from ranktide.llm.quality import drop_low_quality
from ranktide.llm.queries import MIX_SETTINGS, SOURCE_WEIGHTS, default_tokenizer_file
from ranktide.llm.simhash import drop_near_duplicates
from ranktide.llm.tables import CORPUS_TABLES, read_corpus_table
from ranktide.sources.storage import frees_scratch, stores_result

DOCUMENT_COLUMNS = CORPUS_TABLES["documents"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers within their language and source.

    Null or empty text counts as too short. A null language or source forms its own group, and duplicate rows are
    kept or dropped together.
    """
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by many documents, keeping each only in the document with the largest id.

    No rows are dropped, even if all their lines are removed. Rows with no lines removed, including those with null
    text, are unchanged. Rows that share an id count as one document, and a null id ranks lowest.
    """
    has_dropped_lines = col("n_dropped") > 0
    updates = {
        "text": when(has_dropped_lines, col("kept_text")).otherwise(col("text")),
        "n_chars": when(has_dropped_lines, length("kept_text")).otherwise(
            col("n_chars")
        ),
    }
    return (
        deduplicate_lines(docs.select(*DOCUMENT_COLUMNS))
        .withColumns(updates)
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Identical rows are reduced to one, and all null and blank texts count as a single group. Null ids sort last.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source reaches its target share. Copies keep their doc_id.

    A null source forms its own group. Documents with no words are dropped, and identical rows are sampled the same
    number of times.
    """
    return mix_documents(
        docs.select(*DOCUMENT_COLUMNS),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIX_SETTINGS,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per segment with its token ids and position in a sequence.

    Null or empty text yields only the end-of-document token. ``doc_number`` distinguishes rows with a duplicate or
    null doc_id.
    """
    return explode_segments(pack_documents(docs, default_tokenizer_file()))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    return _run_stages(spark, sf_dir, STAGES)


@frees_scratch
def _run_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Run the last stage on the materialised output of the upstream stages.

    Each intermediate result is deleted once the next one has been written.
    """
    *upstream_stages, (_, stage_fn) = stages
    docs = (
        stores_result(_run_stages)(spark, sf_dir, upstream_stages)
        if upstream_stages
        else read_corpus_table(spark, sf_dir, "documents")
    )
    return stage_fn(spark, docs, sf_dir)
