"""Read and write the snapshot archive, which holds one JSON file per market and collection window.

    raw/trending/year=2025/month=02/day=09/region=US/window=06/<name>.json

Each file contains ``{"metadata": {...}, "items": [...]}``. Legacy files may be a bare array of items, lack
metadata, or be stored outside a window partition. Files are represented as rows of ``object_key`` and ``body``,
whether they are read from a directory tree or from a table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    get,
    get_json_object,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode_outer,
    regexp_extract,
    replace,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    try_url_decode,
    try_variant_get,
    when,
)

from ranktide.functions.aggregates import collect_ordered_list
from ranktide.functions.parsing import (
    parse_count,
    parse_date,
    parse_instant,
    parse_rank,
)
from ranktide.functions.times import date_partition_columns, utc_hour, window_start
from ranktide.operators.cleaning import CHANNEL_COUNTS, CHANNEL_FIELDS
from ranktide.operators.ordering import (
    with_window_measures_by_group_size,
    running_total_measure,
)
from ranktide.sources.sinks import create_append_writer
from ranktide.sources.storage import UNLIMITED_FILE_AGE_OPTIONS, stage

# Snapshot path prefix, the schema version and source written to new files, and the fallback for unversioned files.
ARCHIVE_PREFIX = "raw/trending/"
SCHEMA_VERSION = "1.0"
LEGACY_VERSION = "legacy"
SOURCE_NAME = "chart_service"

# Unique key of an archived item, which also defines the load order.
ITEM_KEY = ("object_key", "item_position")

# One item schema for all versions, using the chart service's field names. All values are read as strings
# so that a type mismatch in one field cannot invalidate the whole item.
_SNIPPET_SCHEMA = """struct<publishedAt string, channelId string, title string, description string,
                     channelTitle string, tags array<string>, categoryId string>"""
_STATISTICS_SCHEMA = "struct<viewCount string, likeCount string, commentCount string>"
_ITEM_SCHEMA = f"""
    id string, snippet {_SNIPPET_SCHEMA}, contentDetails struct<duration string>, statistics {_STATISTICS_SCHEMA},
    fetch_timestamp string, fetch_date string, region_code string, trending_rank string,
    category_name string, channel_name string,
    channel_subscriber_count string, channel_view_count string, channel_video_count string
"""
_FILE_SCHEMA = "struct<metadata string, items array<string>>"
# Matches a string array element that starts with a brace, or with an escape sequence that may encode or precede one.
_QUOTED_OBJECT_PATTERN = r'[\[,]\s*+"\s*+(?:\{|\\[nrt]|\\u00[027])'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_WINDOW_PARTITION_PATTERN = rf"(?s)\A{ARCHIVE_PREFIX}year=(\d{{4}})/month=(\d\d)/day=(\d\d)/region=(.*?)/window=(\d\d)/.*"
_ARCHIVE_READ_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}


def read_archive_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the archive files under ``root``. File contents are only read if the query uses ``body``."""
    return _to_file_records(
        spark.read.options(**_ARCHIVE_READ_OPTIONS)
        .format("text")
        .load(f"{root}/{ARCHIVE_PREFIX}")
    )


def stream_archive_folder(
    spark: SparkSession, root: str, max_batch_bytes: int
) -> DataFrame:
    """Stream the archive files under ``root``, with a soft limit of ``max_batch_bytes`` per micro-batch."""
    reader = spark.readStream.options(
        **_ARCHIVE_READ_OPTIONS,
        **UNLIMITED_FILE_AGE_OPTIONS,
        maxBytesPerTrigger=max_batch_bytes,
    )
    return _to_file_records(reader.format("text").load(f"{root}/{ARCHIVE_PREFIX}"))


def observation_fields() -> dict[str, Column]:
    """Return the column expressions that convert an item to a typed observation."""
    return {
        "id": _extract_item_field("id"),
        "region_code": _extract_item_field("region_code"),
        "fetch_timestamp": parse_instant("item.fetch_timestamp"),
        "fetch_date": parse_date("item.fetch_date"),
        "trending_rank": parse_rank("item.trending_rank"),
        "video_title": _extract_item_field("snippet.title"),
        "channel_id": _extract_item_field("snippet.channelId"),
        "category_name": _extract_item_field("category_name"),
        "channel_name": _extract_item_field("channel_name"),
        **{name: parse_count(f"item.{name}") for name in CHANNEL_COUNTS},
        "view_count": parse_count("item.statistics.viewCount"),
        "like_count": parse_count("item.statistics.likeCount"),
        "comment_count": parse_count("item.statistics.commentCount"),
        "channel_looked_up": isnotnull(
            concat(*map(_extract_item_field, CHANNEL_FIELDS))
        ),
    }


def video_fields() -> dict[str, Column]:
    """Return an item's video columns in the raw history schema, including text fields only the catalog needs."""
    tag_variants = try_variant_get(
        try_parse_json("text"), "$.snippet.tags", "array<variant>"
    )
    tags = transform(
        "item.snippet.tags",
        lambda tag, index: _scalar_or_null(tag, get(tag_variants, index)),
    )

    def extract_fields(parent: str, **field_mapping: str) -> list[Column]:
        return [
            _extract_item_field(f"{parent}.{source_name}").alias(name)
            for name, source_name in field_mapping.items()
        ]

    return {
        "id": coalesce(_extract_item_field("id"), lit("")),
        "snippet": struct(
            *extract_fields(
                "snippet",
                published_at="publishedAt",
                channel_id="channelId",
                title="title",
            ),
            *extract_fields(
                "snippet",
                description="description",
                channel_title="channelTitle",
                category_id="categoryId",
            ),
            tags.alias("tags"),
        ),
        "content_details": struct(
            *extract_fields("contentDetails", duration="duration")
        ),
        "statistics": struct(
            *extract_fields(
                "statistics",
                view_count="viewCount",
                like_count="likeCount",
                comment_count="commentCount",
            )
        ),
        "fetch_date": col("item.fetch_date"),
    }


def snapshot_files(files_df: DataFrame) -> DataFrame:
    """Keep only the ``.json`` files under the archive prefix."""
    return files_df.filter(
        col("object_key").startswith(ARCHIVE_PREFIX)
        & col("object_key").endswith(".json")
    )


def parse_files(
    files_df: DataFrame,
    keys_may_repeat: bool = True,
    fields: Callable[[], dict[str, Column]] = observation_fields,
) -> DataFrame:
    """Parse snapshot files into one row of ``fields`` per item, deduplicating redelivered files.

    A file without items yields one row with a null ``item_position``, which carries its ``is_malformed`` flag.
    An object or array in a scalar field becomes null, and an item that is not an object has only null fields.

    Bodies are parsed map-side, so only the typed columns are shuffled. Keys from a directory tree are unique,
    so ``keys_may_repeat=False`` can skip deduplication and its shuffle entirely.
    """
    body = col("body")
    metadata = col("document.metadata")
    documents_df = snapshot_files(files_df).select(
        "object_key",
        _parse_body(body).alias("document"),
        _flag_string_items(body).alias("quoted"),
    )
    version = _scalar_or_null(
        get_json_object(metadata, "$.schema_version"),
        _extract_variant(metadata, "schema_version"),
    )
    exploded_df = documents_df.select(
        "object_key",
        isnull("document").alias("is_malformed"),
        coalesce(version, lit(LEGACY_VERSION)).alias("schema_version"),
        "document.items",
        "quoted",
    ).select("*", posexplode_outer("items").alias("place", "text"))
    item_json = when(get("quoted", col("place")), None).otherwise(col("text"))
    parsed_df = exploded_df.withColumn(
        "item", from_json(item_json, _ITEM_SCHEMA)
    ).select(
        "object_key",
        "is_malformed",
        (col("place") + 1).alias("item_position"),
        "schema_version",
        *[expr.alias(name) for name, expr in fields().items()],
    )
    return parsed_df.distinct() if keys_may_repeat else parsed_df


def filter_archived_items(parsed_df: DataFrame) -> DataFrame:
    """Keep the item rows from ``parse_files``, dropping the placeholders for empty and malformed files."""
    return parsed_df.filter("item_position IS NOT NULL").drop("is_malformed")


def assign_observation_ids(items_df: DataFrame) -> DataFrame:
    """Add an ``obs_id`` that increases in ``ITEM_KEY`` order. Only the files are sorted, not their items."""
    item_counts_df = stage(
        items_df.groupBy("object_key").agg(F.max("item_position").alias("items"))
    )
    offsets_df = with_window_measures_by_group_size(
        item_counts_df,
        [],
        ["object_key"],
        item_counts_df.count(),
        end=running_total_measure("items"),
    )
    obs_id = col("end") - col("items") + col("item_position")
    return items_df.join(offsets_df, "object_key").select(
        obs_id.alias("obs_id"), *items_df.columns
    )


def find_malformed_files(parsed_df: DataFrame) -> DataFrame:
    """Return the keys of files that are not a valid JSON object or array."""
    return parsed_df.filter("is_malformed").select("object_key")


def extract_archived_windows(files_df: DataFrame) -> DataFrame:
    """Extract the market and window from each file's partition path, regardless of its name or contents."""
    year, month, day, region, hour = (
        regexp_extract("object_key", _WINDOW_PARTITION_PATTERN, n) for n in range(1, 6)
    )
    start_time = parse_instant(
        format_string("%s-%s-%sT%s:00:00Z", year, month, day, hour)
    )
    return files_df.select(
        region.alias("region_code"), start_time.alias("window_start")
    )


def read_written_windows(spark: SparkSession, root: str) -> DataFrame:
    """Return the windows written by ``write_snapshots`` under ``root``, undoing Spark's partition value escaping."""
    region = _percent_decode(replace("region_code", lit("__HIVE_DEFAULT_PARTITION__")))
    return extract_archived_windows(read_archive_folder(spark, root)).withColumn(
        "region_code", region
    )


def write_snapshots(videos_df: DataFrame, root: str) -> None:
    """Append enriched, ranked videos to the archive under ``root``, writing one file per fetch.

    Requires one fetch per market and window, so that each partition gets one file containing one JSON document.
    """
    item = struct(
        "kind",
        "etag",
        "id",
        col("snippet").cast(_SNIPPET_SCHEMA).alias("snippet"),
        col("content_details").alias("contentDetails"),
        col("statistics").cast(_STATISTICS_SCHEMA).alias("statistics"),
        "fetch_timestamp",
        "fetch_date",
        "region_code",
        "trending_rank",
        "category_name",
        "channel_name",
        "channel_subscriber_count",
        "channel_view_count",
        "channel_video_count",
    )
    metadata = struct(
        lit(SCHEMA_VERSION).alias("schema_version"),
        lit(SOURCE_NAME).alias("source"),
        "region_code",
        col("fetch_timestamp").alias("fetched_at"),
        size("items").alias("record_count"),
    )
    # Each group is one chart that arrived as a single row, so it is safe to collect into an array.
    charts_df = videos_df.groupBy(
        "fetch_id", "region_code", "fetched_at", "fetch_timestamp"
    ).agg(collect_ordered_list(item, "trending_rank").alias("items"))
    partition_cols = {
        **date_partition_columns("fetched_at"),
        "region": col("region_code"),
        "window": format_string("%02d", utc_hour(window_start("fetched_at"))),
    }
    snapshots_df = charts_df.withColumns(
        {"metadata": metadata, **partition_cols}
    ).select("metadata", "items", *partition_cols)
    create_append_writer(snapshots_df).partitionBy(*partition_cols).json(
        f"{root}/{ARCHIVE_PREFIX}"
    )


def _to_file_records(text_df: DataFrame) -> DataFrame:
    encoded_key = regexp_extract("_metadata.file_path", f".*/({ARCHIVE_PREFIX}.*)", 1)
    return text_df.select(
        _percent_decode(encoded_key).alias("object_key"), col("value").alias("body")
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _parse_body(body: Column) -> Column:
    """Parse a file body into metadata and items, or return null unless it is exactly one JSON object or array.

    Spark stops parsing after the first JSON value, so the body is wrapped in a two-element array with its MD5
    digest as a sentinel, which must parse as the second and last element. A body cannot contain its own digest,
    so this detects both trailing content and truncated documents.
    """
    sentinel = md5(body)

    def parse_with_sentinel(prefix: str, suffix: str, element_schema: str) -> Column:
        wrapped_json = concat(
            lit("["), body, lit(f',{prefix}"'), sentinel, lit(f'"{suffix}]')
        )
        return array(
            from_json(wrapped_json, f"array<{element_schema}>", _STRICT_JSON_OPTIONS)
        )

    def extract_valid_document(pair: Column) -> Column:
        return when(
            (array_size(pair) == 2) & (get(pair, 1)["metadata"] == sentinel), pair[0]
        )

    def extract_valid_array(pair: Column) -> Column:
        document = struct(
            lit(None).cast("string").alias("metadata"), pair[0].alias("items")
        )
        return when(
            (array_size(pair) == 2) & (get(pair, 1) == array(sentinel)), document
        )

    parsed_array = transform(
        parse_with_sentinel("[", "]", "array<string>"), extract_valid_array
    )
    parsed_document = transform(
        parse_with_sentinel('{"metadata":', "}", _FILE_SCHEMA), extract_valid_document
    )
    return when(body.rlike(r"\A\s*\["), parsed_array).otherwise(parsed_document)[0]


def _flag_string_items(body: Column) -> Column:
    """Flag items that are JSON strings. Skip this second parse and return null if none could look like an object."""
    path = when(body.rlike(r"\A\s*\["), "$").otherwise("$.items")
    items = try_variant_get(try_parse_json(body), path, "array<variant>")
    return when(
        body.rlike(_QUOTED_OBJECT_PATTERN),
        transform(items, lambda item: schema_of_variant(item) == "STRING"),
    )


def _extract_item_field(path: str) -> Column:
    return _scalar_or_null(col(f"item.{path}"), _extract_variant(col("text"), path))


def _extract_variant(json_col: Column, path: str) -> Column:
    return try_variant_get(try_parse_json(json_col), f"$.{path}", "variant")


def _scalar_or_null(text: Column, variant: Column) -> Column:
    """Return ``text``, or null if the corresponding JSON ``variant`` is an object or array.

    Spark reads nested values as raw JSON strings. The variant's type is only checked if ``text`` starts with a bracket.
    """
    is_nested = (text.startswith("{") | text.startswith("[")) & (
        schema_of_variant(variant) != "STRING"
    )
    return when(is_nested, None).otherwise(text)
