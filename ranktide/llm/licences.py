"""Detect licence notices in documents with a trained paragraph classifier.

A multinomial logistic regression over unigrams and bigrams assigns each paragraph to a licence family or to the
``unknown`` class, which covers background text and licences not seen in training. That class is calibrated on
held-out paragraphs. A prediction is confirmed only if the paragraph also resembles a template of the predicted family.

The model is fitted with MLlib on a bounded sample. The scan uses only DataFrame functions: the weights are embedded
in the query plan as a literal and every paragraph is classified within its row, so no shuffle is needed.
"""

import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    array_sort,
    array_union,
    avg,
    bool_and,
    coalesce,
    col,
    concat,
    count_if,
    crc32,
    exists,
    exp,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from ranktide.llm.expressions import nested_literal, let, null_to_empty
from ranktide.llm.licence_catalog import (
    FAMILIES,
    RESERVED,
    UNKNOWN,
    LicenceFamily,
    catalog_examples,
)
from ranktide.llm.tables import bounded_sample, create_literal_table
from ranktide.operators.grouping import union_all
from ranktide.sources.storage import stage, staging_scope

# Matching paragraphs may be notices, so they are excluded from the background training sample. Not used when scanning.
_NOTICE_PREFILTER_PATTERN = r"(?i)licen[sc]|copyright|©|r[eé]serv|vorbehalten|domain|commons|permission|warrant|gpl|\bcc\b"
# N-grams found in more than this fraction of background paragraphs are uninformative and excluded from the model.
_MAX_BACKGROUND_FREQUENCY = 0.02
_HOLDOUT_MODULUS = 5
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
_UNKNOWN_SHIFTS = tuple(step / 2 for step in range(-6, 13))
# Spark map lookups are linear scans, so the weight lookup is hash-bucketed into many small maps.
_WEIGHT_MAPS = 4096
# Minimum number of bigrams for a paragraph to fully match as an excerpt of a longer template.
_MIN_EXCERPT_PAIRS = 8
_FINDING_FIELDS = ("paragraph", "family", "probability", "similarity", "confirmed")
_WORD = r"[\p{L}\p{N}]+"
_SENTENCE_END = r"[.!?][^\p{L}\p{N}.!?,]*+$"


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated classifier and its templates, stored as JSON-serialisable values."""

    # ``UNKNOWN``, followed by the families.
    classes: Sequence[str]
    intercepts: Sequence[float]
    # Per-class weights for each unigram and bigram in the vocabulary.
    weights: Mapping[str, Sequence[float]]
    # The bigrams of each template, grouped by class.
    templates: Sequence[Sequence[Sequence[str]]]


@staging_scope()
def train_licence_model(
    documents: DataFrame,
    families: Mapping[str, LicenceFamily] = FAMILIES,
    labelled: DataFrame | None = None,
    max_examples: int = 3000,
    notice_share: float = 0.05,
) -> LicenceModel:
    """Train the classifier on examples generated from ``families`` and background paragraphs from ``documents`` (text).

    ``labelled`` optionally adds examples (paragraph, family); families not in ``families`` are treated as unknown. At
    most ``max_examples`` paragraphs are sampled from each of the two tables. Probabilities are calibrated for a corpus
    in which ``notice_share`` of the paragraphs are notices. If the tables are empty, only generated examples are used.
    """
    classes = [UNKNOWN, *families]
    examples = stage(
        _build_training_examples(documents, families, labelled, max_examples)
        .repartition(1)
        .sortWithinPartitions("draw")
    )
    vocabulary = _build_vocabulary(examples)
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    ).transform(examples)
    is_holdout = pmod("draw", lit(_HOLDOUT_MODULUS)) == 0
    lr_model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60, tol=1e-4
    ).fit(vectors.filter(~is_holdout))
    predictions = lr_model.transform(vectors.filter(is_holdout)).withColumn(
        "logits", vector_to_array("rawPrediction")
    )
    temperature, shift = _calibrate(
        stage(predictions.select("label", "logits")), notice_share
    )

    intercepts = lr_model.interceptVector.toArray() / temperature
    intercepts[0] += shift
    weights = (lr_model.coefficientMatrix.toArray().T / temperature).round(3).tolist()
    templates = [
        [_template_bigrams(text) for text in (*names, *passages)]
        for names, passages in families.values()
    ]
    return LicenceModel(
        classes, intercepts.tolist(), dict(zip(vocabulary, weights)), [[], *templates]
    )


def scan_licences(
    documents: DataFrame,
    model: LicenceModel,
    min_confidence: float = 0.5,
    min_similarity: float = 0.7,
    paragraph_break: str = "\n",
) -> DataFrame:
    """Detect the licences declared in each row of ``documents`` (doc_id, text).

    ``findings`` lists the paragraphs whose probability of being a notice is at least ``min_confidence``. Each has a
    zero-based position, the most likely family, its probability, the similarity to its nearest template, and whether
    that similarity confirms the prediction. ``licences`` lists the confirmed families in text order.
    ``paragraph_break`` is a regular expression.

    A break within a sentence may be a hard wrap, so lines separated by such breaks are also classified as one block.
    A confirmed block finding replaces the findings of its lines, except for notices of other licences.

    ``licence`` is the first entry of ``licences``, as a work states its own terms before those of bundled components.
    "All rights reserved" is used only as a fallback, since many open licences begin with these words.
    ``probability`` is the highest among that family's confirmed findings. If no family is confirmed, ``licence`` is
    ``unknown`` and ``probability`` is null.

    Texts are scanned in full, and null or empty texts have no findings. Returns one row per input row, including rows
    with null or duplicate ids, so empty input gives empty output. Other columns are ignored.
    """
    templates = nested_literal(model.templates, "array<array<array<string>>>")

    def build_finding(
        position: Column, bigrams: Column, probabilities: Column
    ) -> Column:
        family_probabilities = F.slice(probabilities, 2, len(model.classes))
        best_class = array_position(
            family_probabilities, array_max(family_probabilities)
        )
        finding = let(
            _similarity(array_distinct(bigrams), templates[best_class]),
            lambda similarity: struct(
                position.alias("paragraph"),
                lit(list(model.classes))[best_class].alias("family"),
                probabilities[best_class].alias("probability"),
                similarity.alias("similarity"),
                (similarity >= min_similarity).alias("confirmed"),
                bigrams.alias("pairs"),
                templates[best_class].alias("templates"),
            ),
        )
        return when(1 - probabilities[0] >= min_confidence, finding)

    def classify_paragraph(paragraph: Column, position: Column) -> Column:
        return let(
            _unigrams_and_bigrams(paragraph),
            lambda ngrams: let(
                _softmax(_logits(concat(ngrams["words"], ngrams["pairs"]), model)),
                lambda probabilities: build_finding(
                    position, ngrams["pairs"], probabilities
                ),
            ),
        )

    def classify_block(block: Column) -> Column:
        lines = block["lines"]
        count = size(block["lines"])
        texts = when(count > 1, array_prepend(lines, array_join(lines, " "))).otherwise(
            lines
        )
        classified = transform(
            texts,
            lambda text, index: classify_paragraph(
                text, block["first"] + greatest(index - 1, lit(0))
            ),
        )
        return let(
            classified,
            lambda results: _resolve_findings(
                results[0], array_compact(F.slice(results, -count, count))
            ),
        )

    def select_output_fields(finding: Column) -> Column:
        return struct(*[finding[name].alias(name) for name in _FINDING_FIELDS])

    blocks = let(split(null_to_empty("text"), paragraph_break), _group_wrapped_lines)
    findings = transform(
        flatten(transform(blocks, classify_block)), select_output_fields
    )
    # The explode generator stops Spark from inlining the whole scan into every column and filter that uses its result.
    scanned = documents.select("doc_id", explode(array(findings)).alias("findings"))
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    licence = coalesce(
        get(array_remove("licences", RESERVED), 0), get("licences", 0), lit(UNKNOWN)
    )
    primary_findings = let(
        col("licence"),
        lambda family: F.filter(confirmed, lambda finding: finding["family"] == family),
    )
    return (
        scanned.withColumn("licences", array_distinct(confirmed["family"]))
        .withColumn("licence", licence)
        .select(
            "doc_id",
            "licence",
            array_max(primary_findings["probability"]).alias("probability"),
            "licences",
            "findings",
        )
    )


def _group_wrapped_lines(lines: Column) -> Column:
    """Group ``lines`` into blocks, each with its ``first`` position, split at sentence ends and lines without words."""

    def get_block_end(line: Column, index: Column) -> Column:
        is_wrapped = (
            null_to_empty(get(lines, index + 1)).rlike(_WORD)
            & line.rlike(_WORD)
            & ~line.rlike(_SENTENCE_END)
        )
        return when(~is_wrapped, index + 1)

    def build_block(start: Column, end: Column) -> Column:
        return struct(
            start.alias("first"), F.slice(lines, start + 1, end - start).alias("lines")
        )

    return let(
        array_compact(transform(lines, get_block_end)),
        lambda ends: transform(
            ends,
            lambda end, index: build_block(coalesce(get(ends, index - 1), lit(0)), end),
        ),
    )


def _resolve_findings(block_finding: Column, line_findings: Column) -> Column:
    """Return a block's findings in text order. A confirmed ``block_finding`` replaces the line findings it covers.

    A confirmed line from another family is kept separately if it contains a full template, or shares more than twice
    as many bigrams with its own family's templates as with those of the block's family.
    """

    def count_shared_bigrams(line: Column, finding: Column) -> Column:
        return size(array_intersect(line["pairs"], flatten(finding["templates"])))

    def is_separate_notice(line: Column) -> Column:
        has_full_template = exists(
            line["templates"],
            lambda template: size(array_except(template, line["pairs"])) == 0,
        )
        is_unrelated = count_shared_bigrams(line, line) > 2 * count_shared_bigrams(
            line, block_finding
        )
        return (
            line["confirmed"]
            & (line["family"] != block_finding["family"])
            & (has_full_template | is_unrelated)
        )

    covered_findings = F.filter(
        line_findings, lambda line: line["confirmed"] & ~is_separate_notice(line)
    )
    repositioned = block_finding.withField(
        "paragraph",
        coalesce(array_min(covered_findings["paragraph"]), block_finding["paragraph"]),
    )
    merged = array_append(F.filter(line_findings, is_separate_notice), repositioned)
    sorted_findings = array_sort(
        merged, lambda left, right: left["paragraph"] - right["paragraph"]
    )
    return when(block_finding["confirmed"], sorted_findings).otherwise(line_findings)


def _unigrams_and_bigrams(paragraph: Column) -> Column:
    """Tokenise a paragraph into a struct of lowercase unigrams (``words``) and bigrams (``pairs``)."""

    def with_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        bigrams = transform(
            next_words, lambda word, index: concat(words[index], lit(" "), word)
        )
        return struct(words.alias("words"), bigrams.alias("pairs"))

    return let(regexp_extract_all(lower(paragraph), lit(_WORD), 0), with_bigrams)


def _template_bigrams(text: str) -> list[str]:
    return sorted(
        {" ".join(pair) for pair in pairwise(re.findall(r"[^\W_]+", text.lower()))}
    )


def _logits(ngrams: Column, model: LicenceModel) -> Column:
    """Compute per-class logits as the intercepts plus the weights of each distinct in-vocabulary n-gram."""
    buckets: list[dict[str, int]] = [{} for _ in range(_WEIGHT_MAPS)]
    for index, ngram in enumerate(model.weights):
        buckets[zlib.crc32(ngram.encode()) % _WEIGHT_MAPS][ngram] = index
    index_maps = nested_literal(buckets, "array<map<string, int>>")
    weights = nested_literal(list(model.weights.values()), "array<array<double>>")
    feature_indices = array_compact(
        transform(
            ngrams,
            lambda ngram: index_maps[crc32(ngram.cast("binary")) % _WEIGHT_MAPS][ngram],
        )
    )
    return aggregate(
        array_distinct(feature_indices),
        nested_literal(model.intercepts, "array<double>"),
        lambda logits, index: zip_with(
            logits, weights[index], lambda logit, weight: logit + weight
        ),
    )


def _softmax(logits: Column) -> Column:
    def normalise(exponentials: Column) -> Column:
        total = aggregate(exponentials, lit(0.0), lambda acc, value: acc + value)
        return let(
            total,
            lambda denominator: transform(
                exponentials, lambda value: value / denominator
            ),
        )

    def exponentiate_shifted(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_logit: transform(values, lambda value: exp(value - max_logit)),
        )

    return let(let(logits, exponentiate_shifted), normalise)


def _similarity(bigrams: Column, templates: Column) -> Column:
    """Return the highest bigram overlap coefficient between the paragraph and any template."""

    def compute_overlap(paragraph_bigrams: Column, template: Column) -> Column:
        denominator = least(
            size(template), greatest(size(paragraph_bigrams), lit(_MIN_EXCERPT_PAIRS))
        )
        return try_divide(
            size(array_intersect(paragraph_bigrams, template)), denominator
        )

    overlaps = let(
        bigrams,
        lambda paragraph_bigrams: transform(
            templates, lambda template: compute_overlap(paragraph_bigrams, template)
        ),
    )
    return coalesce(array_max(overlaps), lit(0.0))


def _build_training_examples(
    documents: DataFrame,
    families: Mapping[str, LicenceFamily],
    labelled: DataFrame | None,
    max_examples: int,
) -> DataFrame:
    """Build examples with ``grams``, ``label``, a background flag (``ordinary``) and a sort/split hash (``draw``)."""
    catalog_rows = [
        {"paragraph": paragraph, "family": family}
        for paragraph, family in catalog_examples(families)
    ]
    texts = bounded_sample(
        documents.select(null_to_empty("text").alias("text")), max_examples // 4
    )
    paragraphs = texts.select(explode(split("text", "\n")).alias("paragraph"))
    background = stage(
        paragraphs.filter(~col("paragraph").rlike(_NOTICE_PREFILTER_PATTERN))
    )
    tables = [
        create_literal_table(
            documents.sparkSession, catalog_rows, "paragraph string, family string"
        ),
        bounded_sample(background, max_examples).withColumn(
            "family", lit(None).cast("string")
        ),
    ]
    if labelled is not None:
        tables.append(
            bounded_sample(
                labelled.select("paragraph", "family").dropna(), max_examples
            )
        )
    distinct_ngrams = let(
        _unigrams_and_bigrams(col("paragraph")),
        lambda ngrams: array_union(ngrams["words"], ngrams["pairs"]),
    )
    return union_all(tables).select(
        distinct_ngrams.alias("grams"),
        coalesce(array_position(lit(list(families)), col("family")), lit(0))
        .cast("int")
        .alias("label"),
        isnull("family").alias("ordinary"),
        xxhash64("paragraph").alias("draw"),
    )


def _build_vocabulary(examples: DataFrame) -> list[str]:
    """Collect the n-grams of the labelled examples, excluding those that are frequent in background text."""
    max_background_count = max(
        _MAX_BACKGROUND_FREQUENCY * examples.filter("ordinary").count(), 10
    )
    by_ngram = examples.select(explode("grams").alias("gram"), "ordinary").groupBy(
        "gram"
    )
    flagged_ngrams = by_ngram.agg(
        (~bool_and("ordinary") & (count_if("ordinary") <= max_background_count)).alias(
            "telling"
        )
    )
    return sorted(row.gram for row in flagged_ngrams.filter("telling").collect())


def _calibrate(holdout: DataFrame, notice_share: float) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class shift that minimise log loss on ``holdout`` (label, logits)."""
    param_grid = [
        {"temperature": temperature, "shift": shift}
        for temperature, shift in product(_TEMPERATURES, _UNKNOWN_SHIFTS)
    ]
    trials = holdout.select(
        "*",
        inline(
            nested_literal(
                param_grid, "array<struct<temperature double, shift double>>"
            )
        ),
    )
    adjusted_logits = expr(
        "transform(logits, (logit, class) -> logit / temperature + IF(class = 0, shift, 0))"
    )
    loss = -log(greatest(_softmax(adjusted_logits)[col("label")], lit(1e-12)))
    notice_loss, unknown_loss = (
        avg(when(condition, loss))
        for condition in (col("label") > 0, col("label") == 0)
    )
    losses = trials.groupBy("temperature", "shift").agg(
        (notice_share * notice_loss + (1 - notice_share) * unknown_loss).alias("loss")
    )
    best = losses.orderBy("loss", "temperature", "shift").first()
    return best.temperature, best.shift
