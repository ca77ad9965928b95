"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lower, lpad, sha1, sha2

from ranktide.llm.html_text import extract_main_text, train_block_classifier
from ranktide.llm.licences import scan_licences, train_licence_model
from ranktide.llm.line_dedup import deduplicate_lines
from ranktide.llm.mixing import MixSettings, assign_cyclic_weights, plan_mix
from ranktide.llm.neighbours import NeighbourIndex
from ranktide.llm.packing import pack_documents, explode_segments
from ranktide.llm.quality import judge_quality
from ranktide.llm.simhash import near_duplicate_groups
from ranktide.llm.tables import read_corpus_table
from ranktide.llm.url_filter import ALLOW, BLOCK, URL_LABEL_SCHEMA, UrlRule, judge_urls
from ranktide.llm.warc import read_warc, write_warc
from ranktide.sources.storage import frees_scratch, resolve_output_folder
from ranktide.sources.tables import empty_table, has_table

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(scale=1.5, max_passes=2)


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder of byte_bpe_50k.json."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to its host's path templates.

    Templates are classified using the ``url_labels`` table (url, is_bad). If it is missing, only the rules apply.
    """
    has_labels = has_table(spark, data_dir, "url_labels")
    labels = (
        read_corpus_table(spark, data_dir, "url_labels")
        if has_labels
        else empty_table(spark, URL_LABEL_SCHEMA)
    )
    return judge_urls(read_corpus_table(spark, data_dir, "pages"), labels, URL_RULES)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate frequent lines and return each document's line counts and the SHA-256 of its remaining text."""
    cleaned = deduplicate_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % query_every == 0), k
    )


@frees_scratch
def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``warc/``, then read them back and return each record's metadata."""
    warc_dir = f"{resolve_output_folder(spark, output_dir)}/warc"
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    digest = coalesce(sha1("payload"), "payload_digest").alias("payload_digest")
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint, and the minimum id and the size of its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id", "group_size")


@frees_scratch
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    documents = read_corpus_table(spark, data_dir, "documents")
    mix = plan_mix(
        documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), MIX_SETTINGS
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licence and the paragraphs that declare it."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return scan_licences(documents, train_licence_model(documents))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rule-based and per-cohort outlier checks."""
    return judge_quality(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance", "compared_with"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document segment's position in the packed training sequences, with a checksum of its token ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return explode_segments(
        pack_documents(documents, tokenizer_file or default_tokenizer_file())
    ).drop("token_ids")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, removing menus, ads and other boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
