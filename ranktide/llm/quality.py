"""Quality filtering for documents that are too short, too repetitive, or outliers for their language and source.

Text statistics are computed per row, so texts are read once and never shuffled. The statistics form a feature vector,
which is an outlier if its Mahalanobis distance from the cohort's robust estimate is large. The baseline is thus learnt
from the data: symbols may be common in source code, and capitals in German. Only DataFrame functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from ranktide.llm.expressions import WORD, let, null_to_empty
from ranktide.llm.robust_estimates import (
    chi_square_quantile,
    fit_cohorts,
    with_squared_distance,
)
from ranktide.llm.tables import lookup_join
from ranktide.operators.grouping import get_first_per_group
from ranktide.sources.storage import frees_scratch, stage

_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
    "n_marks": r"[\p{P}\p{S}]",
}

# Feature expressions, each mapped to its minimum standard deviation. Square roots and logarithms stabilize the
# variances. The smoothing constants in the denominators stop a single address or key from dominating a short text.
# Length is deliberately not a feature: an unusually long document is not low quality.
_FEATURES = {
    "ln((word_chars + 100) / (n_words + 20))": 0.08,
    "sqrt(n_symbols / (word_chars + 100))": 0.04,
    "sqrt(n_capitals / (word_chars + 100))": 0.07,
    "sqrt(n_digits / (word_chars + 100))": 0.10,
    "sqrt(n_marks / (word_chars + 100))": 0.05,
    "sqrt(n_dup_lines / (n_lines + 5))": 0.13,
    "sqrt(n_repeat_words / (n_words + 20))": 0.13,
    "sqrt(n_doubled_words / (n_words + 20))": 0.05,
}

_SOURCE_KEY = ("lang", "source")
# Cohort levels and their grouping keys, from most to least specific.
_COHORTS = {"source": _SOURCE_KEY, "language": ("lang",), "corpus": ()}
# Number of bits needed to hold any array index.
_START_BITS = 31


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the rule-based checks and outlier detection."""

    min_words: int = 10
    # Maximum percentage of a text's words covered by repeated n-grams of ``window_words`` words.
    max_repeat_percent: int = 20
    window_words: int = 5
    # Fraction of a cohort assumed to be inliers.
    support: float = 0.6
    # Fraction of a normal distribution that would be rejected.
    tail_share: float = 1e-4
    # Minimum number of distinct texts per cohort that pass the rule-based checks.
    min_cohort_size: int = 50

    def __post_init__(self):
        if not (0.5 <= self.support < 1 and 0 < self.tail_share < 1):
            raise ValueError(
                "The support must be from 0.5 to below 1, and the tail share between 0 and 1."
            )


def text_statistics(text: Column, window_words: int = 5) -> Column:
    """Return a struct of counts over the full text, treating null as empty.

    The fields count words (``n_words``), their code points (``word_chars``), characters in each of four classes,
    non-blank lines, non-blank lines that duplicate an earlier one, words covered by a repeated n-gram, and words
    equal to the previous word.
    """
    text = null_to_empty(text)

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            **{
                name: regexp_count(parts["notable"], lit(pattern))
                for name, pattern in _CHARACTER_CLASSES.items()
            },
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, window_words),
            "n_doubled_words": size(
                F.filter(words, lambda word, index: word == get(words, index - 1))
            ),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    parts = struct(
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        # Most characters match none of the classes. Stripping them once avoids scanning them four times.
        regexp_replace(text, "[a-z ]+", "").alias("notable"),
    )
    return let(parts, build_counts)


@frees_scratch
def judge_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return text statistics and a ``kept`` flag for each row of ``documents`` (doc_id, text, lang, source).

    ``base_failed`` flags rows that fail the rule-based checks. ``distance`` is measured against the document's
    (lang, source) cohort, falling back to its language and then the corpus if there are too few texts;
    ``compared_with`` names the level used. If the corpus is also too small, both are null and only the rules apply.

    A null text is treated as empty and fails. A null language or source forms its own group. Duplicate texts count
    once when fitting. Every row gets a result, including rows with a null or duplicate id, and a distance equal to
    the threshold is kept. Texts are not truncated. Empty input returns no rows. Other columns are ignored.
    """
    evaluated = _evaluate_quality(documents, col("doc_id").cast("bigint"), settings)
    return evaluated.select(
        "doc_id", "counts.*", "base_failed", "compared_with", "distance", "kept"
    )


@frees_scratch
def drop_low_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, preserving all input columns.

    Rows are staged with their statistics while the models are fitted, and the models are then broadcast. Texts are
    only shuffled if the number of (lang, source) pairs exceeds the broadcast limit of ``lookup_join``.
    """
    # Parquet does not allow duplicate field names, so stage the columns under positional names.
    positional_schema = StructType(
        [
            StructField(f"_{i}", field.dataType)
            for i, field in enumerate(documents.schema)
        ]
    )
    evaluated = _evaluate_quality(
        documents, struct("*").cast(positional_schema).alias("document"), settings
    )
    return evaluated.filter("kept").select("document.*").toDF(*documents.columns)


def _evaluate_quality(
    documents: DataFrame, passthrough_col: Column, settings: QualitySettings
) -> DataFrame:
    """Compute the ``counts`` and quality flags for each row, retaining ``passthrough_col``."""
    stats = stage(
        documents.select(
            passthrough_col,
            col("lang").cast("string"),
            col("source").cast("string"),
            xxhash64(null_to_empty("text")).alias("text_hash"),
            text_statistics(col("text"), settings.window_words).alias("counts"),
        )
    )
    too_repetitive = 100 * col("n_repeat_words") > settings.max_repeat_percent * col(
        "n_words"
    )
    features = stats.select("*", "counts.*").withColumns(
        {
            "base_failed": (col("n_words") < settings.min_words) | too_repetitive,
            "vector": array(*map(expr, _FEATURES)),
        }
    )
    with_models = lookup_join(
        features,
        _fit_models_by_source(features, settings),
        _SOURCE_KEY,
        "n_docs",
        "left",
    )
    threshold = chi_square_quantile(1 - settings.tail_share, len(_FEATURES)) ** 0.5
    scored = with_squared_distance(with_models, len(_FEATURES)).withColumn(
        "distance", sqrt("squared_distance")
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & coalesce(col("distance") <= threshold, lit(True))
    )


def _fit_models_by_source(features: DataFrame, settings: QualitySettings) -> DataFrame:
    """Return a model for each (lang, source), fitted on its most specific cohort that is large enough."""
    cohort_ids = [to_json(array(lit(name), *keys)) for name, keys in _COHORTS.items()]
    texts = stage(
        features.filter(~col("base_failed"))
        .select(*_SOURCE_KEY, "text_hash", "vector")
        .distinct()
    )
    tagged = features.selectExpr(*_SOURCE_KEY, "false AS is_text").union(
        texts.selectExpr(*_SOURCE_KEY, "true")
    )
    memberships = stage(
        tagged.groupBy(*_SOURCE_KEY)
        .agg(
            count_if(~col("is_text")).alias("n_docs"),
            count_if("is_text").alias("n_texts"),
        )
        .select("*", posexplode(array(*cohort_ids)).alias("level", "cohort"))
    )
    cohorts = memberships.groupBy("cohort").agg(
        F.sum("n_texts").alias("size"), count("*").alias("n_sources")
    )
    eligible = stage(
        cohorts.filter(col("size") >= settings.min_cohort_size).drop("size")
    )
    selected = stage(
        get_first_per_group(
            lookup_join(memberships, eligible, ["cohort"], "n_sources"),
            _SOURCE_KEY,
            ["level"],
        )
    )

    # Only fit a broader cohort if at least one source falls back to it.
    used = lookup_join(
        memberships,
        stage(selected.select(*eligible.columns).distinct()),
        ["cohort"],
        "n_sources",
    )
    used_by_source = stage(
        used.groupBy(*_SOURCE_KEY, "n_texts").agg(
            collect_list("cohort").alias("cohorts")
        )
    )
    members = lookup_join(texts, used_by_source, _SOURCE_KEY, "n_texts").selectExpr(
        "explode(cohorts) AS cohort", "vector"
    )
    models = fit_cohorts(
        stage(members),
        list(_FEATURES.values()),
        settings.support,
        settings.min_cohort_size,
    )
    compared_with = lit(list(_COHORTS))[col("level")].alias("compared_with")
    source_models = lookup_join(selected, models, ["cohort"], "size")
    return stage(
        source_models.select(
            *_SOURCE_KEY, "n_docs", compared_with, "centre", "precision"
        )
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Each n-gram's hash and start index are packed into one integer and sorted to find candidate duplicates. Only those
    few candidates are then sorted and compared by their words, so the count is exact and takes ``O(n log n)`` time.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(ngram_size)]

    def count_covered_words(starts: Column) -> Column:
        new_words = transform(
            starts,
            lambda start, index: least(start - get(starts, index - 1), lit(ngram_size)),
        )
        return aggregate(new_words, lit(0), lambda acc, x: acc + x)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    packed_ngrams = transform(
        sequence(lit(0), size(words) - ngram_size),
        lambda start: shiftleft(xxhash64(*get_ngram(start)), _START_BITS) + start,
    )
    candidates = _filter_duplicate_entries(
        packed_ngrams, lambda packed: shiftright(packed, _START_BITS)
    )
    repeated = _filter_duplicate_entries(
        transform(candidates, unpack_ngram), lambda entry: entry["words"]
    )
    return when(
        size(words) > ngram_size,
        let(sort_array(repeated["start"]), count_covered_words),
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the array entries whose ``key`` is not unique. Sorting the entries must make equal keys adjacent."""

    def filter_sorted(ordered: Column) -> Column:
        def keep_adjacent_duplicates(keys: Column) -> Column:
            return F.filter(
                ordered,
                lambda _, i: (keys[i] == get(keys, i - 1))
                | (keys[i] == get(keys, i + 1)),
            )

        return let(transform(ordered, key), keep_adjacent_duplicates)

    return let(sort_array(entries), filter_sorted)
