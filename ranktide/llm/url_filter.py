"""Filter URLs with manual rules, falling back to path templates learned per host.

The paths of each host form a prefix tree, which is generalised top-down:

1. Numbers and identifiers are normalised to ``{n}`` and ``{id}``, and low-support segments become ``*``.
2. Sibling branches with statistically similar labels are merged along with their subtrees, pooling their labels.
3. Each resulting template is scored by its smoothed bad-label rate (purity). High-purity templates are rejected.

Only DataFrame functions are used. URLs are pre-aggregated by normalised path pattern, so hot hosts do not cause skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    get,
    greatest,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    try_divide,
    unhex,
    when,
)

from ranktide.llm.expressions import ascii_lower, nested_literal, let, null_to_empty
from ranktide.llm.tables import lookup_join
from ranktide.operators.grouping import union_all
from ranktide.sources.storage import frees_scratch, stage

ALLOW, BLOCK = "allow", "block"
URL_LABEL_SCHEMA = "url string, is_bad boolean"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER = r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}+)\b"
_COUNT_COLUMNS = ("pages", "labelled", "bad")
_NODE_KEY = ("host", "template")
# Look ahead for the next branch point when more levels than this remain. Affects performance only, not the templates.
_LOOK_AHEAD_LEVELS = 4


class UrlRule(NamedTuple):
    """An allow or block rule matching a lower-case host, including its subdomains, and the prefix ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for inferring and rejecting path templates."""

    # A segment shared by fewer URLs at its position in the tree becomes a wildcard.
    min_support: int = 5
    # Minimum number of labels for a branch to be compared with its siblings.
    min_labels: int = 5
    # Branches are merged if their bad-label rate is within this many standard errors of the pooled rate.
    max_standard_errors: float = 2.0
    # Smoothing prior: the pseudo-count of labels added to each template, at the bad-label rate of the whole crawl.
    prior_labels: float = 5.0
    # A template is rejected if its smoothed bad-label rate is at least this value.
    min_purity: float = 0.7
    # If set, segments beyond this depth collapse into one trailing ``**`` wildcard. By default, full paths are used.
    max_depth: int | None = None


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


@frees_scratch
def judge_urls(
    pages: DataFrame,
    labelled_urls: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify each row of ``pages`` (page_id, url) as allow or block, learning from ``labelled_urls`` (url, is_bad).

    Returns page_id, host, path, the longest matching ``rule``, the ``verdict``, and the ``template`` with its count
    of ``labelled`` URLs and its smoothed ``purity``. Rules take precedence over templates.

    A null URL, or one without ``://``, has an empty host and path and is classified like any other. Null labels are
    ignored, and a template without labels is never rejected. Every row is counted and returned, even with a null
    or duplicate id; empty input gives empty output. Among rules of equal length, block takes precedence. There is
    no limit on URL length. Other columns are ignored.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule must allow or block, not: {', '.join(sorted(invalid_verdicts))}"
        )
    parsed_pages = _parse_urls(pages, "page_id", settings)
    parsed_labels = _parse_urls(
        labelled_urls.filter(col("is_bad").isNotNull()), "is_bad", settings
    )
    url_counts = union_all(
        [
            parsed_pages.selectExpr(
                "host", "segments", "1L AS pages", "0L AS labelled", "0L AS bad"
            ),
            parsed_labels.selectExpr(
                "host",
                "segments",
                "0L AS pages",
                "1L AS labelled",
                "bigint(is_bad) AS bad",
            ),
        ]
    )
    patterns = _infer_templates(
        stage(_sum_counts(url_counts, "host", "segments")), settings
    )
    scored_pages = lookup_join(
        parsed_pages,
        _score_templates(patterns, settings),
        ["host", "segments"],
        "pages",
    )
    is_rejected = (col("labelled") > 0) & (col("purity") >= settings.min_purity)
    return scored_pages.withColumn("rule", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        concat("rule.host", "rule.path").alias("rule"),
        coalesce("rule.verdict", when(is_rejected, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "template",
        "labelled",
        "purity",
    )


def _parse_urls(
    urls: DataFrame, extra_column: str, settings: TemplateSettings
) -> DataFrame:
    """Parse URLs into host, path and segments, replacing numbers and identifiers in the segments with placeholders."""
    path = url_path(col("url"))
    normalised_path = regexp_replace(
        regexp_replace(path, _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )
    segments = array_remove(split(normalised_path, "/"), "")
    if settings.max_depth is not None:
        segments = let(
            segments,
            lambda parts: when(size(parts) <= settings.max_depth, parts).otherwise(
                array_append(F.slice(parts, 1, settings.max_depth), "**")
            ),
        )
    return urls.select(
        extra_column,
        url_host(col("url")).alias("host"),
        path.alias("path"),
        segments.alias("segments"),
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        count("*").alias("members"),
    )


def _has_min_support(settings: TemplateSettings) -> Column:
    return greatest("pages", "labelled") >= settings.min_support


def _infer_templates(patterns: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Build the ``template`` of each path pattern top-down. ``level`` tracks the number of segments processed."""
    pending = patterns.drop("members").withColumns(
        {"template": lit(""), "level": lit(0)}
    )
    completed = []
    remaining_levels = size("segments") - col("level")
    while max_remaining := pending.agg(F.max(remaining_levels)).first()[0]:
        if max_remaining > _LOOK_AHEAD_LEVELS:
            pending = stage(_descend_to_branch_points(pending, settings))
        completed.append(pending.filter(remaining_levels == 0))
        pending = stage(
            _descend_one_level(pending.filter(remaining_levels > 0), settings)
        )
    return union_all([*completed, pending]).drop("level")


def _descend_one_level(patterns: DataFrame, settings: TemplateSettings) -> DataFrame:
    with_segment = patterns.withColumn("segment", get("segments", "level"))
    joined = lookup_join(
        with_segment,
        _find_literal_branches(with_segment, settings),
        [*_NODE_KEY, "segment"],
        "members",
        "left",
    )
    return _extend_templates(joined, array(coalesce("name", lit("*")))).select(
        *patterns.columns
    )


def _descend_to_branch_points(
    patterns: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Advance the patterns of each node to their next possible branch point in a single step.

    A level does not branch if its segments are all identical or all wildcards. Skipping ahead makes the number of
    Spark jobs for a long path scale with its branch points rather than its length.
    """
    remaining_levels = size("segments") - col("level")
    # Hash the node key to avoid repeating a long template for every exploded segment.
    keyed = patterns.withColumn("node", unhex(sha2(concat(*_NODE_KEY), 256)))
    exploded_segments = posexplode(
        F.slice("segments", col("level") + 1, remaining_levels)
    ).alias("step", "segment")
    branches = _sum_counts(
        keyed.select("node", *_COUNT_COLUMNS, exploded_segments),
        "node",
        "step",
        "segment",
    )
    literal_segment = F.max(when(_has_min_support(settings), col("segment")))
    steps = branches.groupBy("node", "step").agg(
        coalesce(literal_segment, lit("*")).alias("name"),
        (literal_segment.isNotNull() & (count("*") > 1)).alias("forks"),
        F.sum("members").alias("members"),
    )
    names = sort_array(collect_list(struct("step", "name")))["name"]
    prefix_length = coalesce(F.min(when(col("forks"), col("step"))), F.max("step") + 1)
    prefixes = steps.groupBy("node").agg(
        F.slice(names, 1, prefix_length).alias("run"), F.max("members").alias("members")
    )
    joined = lookup_join(
        keyed, stage(prefixes.filter(size("run") > 0)), ["node"], "members", "left"
    )
    return _extend_templates(
        joined, F.slice(coalesce("run", array()), 1, remaining_levels)
    ).select(*patterns.columns)


def _extend_templates(patterns: DataFrame, names: Column) -> DataFrame:
    template = concat_ws("/", "template", names)
    return patterns.withColumns(
        {"template": template, "level": col("level") + size(names)}
    )


def _find_literal_branches(
    patterns: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return the non-wildcard segments of one level. ``name`` is the segment itself, or its pool if it is merged.

    Siblings are compared within two pools, mostly good and mostly bad. The rate of a single pool would fall between
    the two groups and represent neither.
    """
    bad_rate = try_divide("bad", "labelled")
    pool_name = when(bad_rate > 0.5, "{mostly-bad}").otherwise("{mostly-good}")
    branches = stage(
        _sum_counts(patterns, *_NODE_KEY, "segment")
        .filter(_has_min_support(settings))
        .withColumn("pool", when(col("labelled") >= settings.min_labels, pool_name))
    )
    pools = branches.groupBy(*_NODE_KEY, "pool").agg(
        try_divide(F.sum("bad"), F.sum("labelled")).alias("pooled"),
        count("*").alias("siblings"),
    )
    pooled_rate = col("pooled")
    standard_error = sqrt(try_divide(pooled_rate * (1 - pooled_rate), col("labelled")))
    should_merge = (col("siblings") > 1) & (
        F.abs(bad_rate - pooled_rate) <= settings.max_standard_errors * standard_error
    )
    joined = lookup_join(branches, stage(pools), [*_NODE_KEY, "pool"], "siblings")
    name = coalesce(when(should_merge, col("pool")), "segment")
    return stage(joined.select(*_NODE_KEY, "segment", "members", name.alias("name")))


def _score_templates(patterns: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Join each path pattern to the label count and smoothed purity of its template."""
    base_rate = (
        patterns.agg(try_divide(F.sum("bad"), F.sum("labelled"))).first()[0] or 0.0
    )
    purity = try_divide(
        col("bad") + settings.prior_labels * base_rate,
        col("labelled") + settings.prior_labels,
    )
    templates = stage(
        _sum_counts(patterns, *_NODE_KEY).select(
            *_NODE_KEY, "members", "labelled", purity.alias("purity")
        )
    )
    scored = lookup_join(
        patterns.select(*_NODE_KEY, "segments", "pages"),
        templates,
        _NODE_KEY,
        "members",
    )
    return stage(
        scored.filter(col("pages") > 0).replace("", "/", "template").drop("members")
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    rules_array = nested_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict string, host string, path string>>",
    )
    dot_prefixed_host = concat(lit("."), "host")

    def matches_rule(rule: Column) -> Column:
        return dot_prefixed_host.endswith(concat(lit("."), rule["host"])) & col(
            "path"
        ).startswith(rule["path"])

    return get(F.filter(rules_array, matches_rule), 0)
