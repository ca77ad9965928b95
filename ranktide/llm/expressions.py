"""Column expressions shared by the corpus operators."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    from_json,
    isnull,
    lit,
    transform,
    translate,
    xxhash64,
)

from ranktide.functions.columns import ColumnOrName

# A word is a run of characters other than ASCII whitespace. Python's ``bytes.split`` uses the same delimiters.
WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise inlines an expression at every reference, and re-evaluates it per element inside a lambda.
    """
    return transform(array(value), lambda x: body(x))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, which is far cheaper to plan than an expression per item."""
    return from_json(lit(json.dumps(value)), data_type)


def row_key(*content_cols: str) -> Column:
    """Build a document join key from ``doc_id`` and a hash of ``content_cols``, as ids may be null or duplicated."""
    hash_inputs = [
        expr
        for name in content_cols
        for expr in (isnull(name), col(name).cast("string"))
    ]
    return concat_ws(
        ":", col("doc_id").cast("bigint"), F.hex(xxhash64(*hash_inputs))
    ).alias("row_key")
