"""Generate text briefs grounded only in the fact package.

The library has no built-in language model client. Callers pass any function that maps a prompt to a response;
without one, each brief is rendered from a sentence template using values from the package.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    inline,
    lit,
    size,
    struct,
    to_json,
    when,
)

from ranktide.operators.facts import SECTIONS
from ranktide.sources.sinks import JSON_OPTIONS

INSTRUCTIONS = """\
You put figures about video charts into words for a reader who cannot see them.
The JSON below is all that you know. Quote its numbers as they are, and say so if it cannot answer something.
A probability is a model's estimate for tomorrow, not something that happened.
The figures show neither causes nor statistical significance, and cover only the markets that they list.
Be brief, and use everyday words instead of field names."""


class Topic(NamedTuple):
    """A brief's question, the fact package sections it may use, and a fallback SQL template used without a model."""

    question: str
    sections: tuple[str, ...]
    sentence: str


TOPICS = {
    "trend_summary": Topic(
        "Which channels, categories and markets stand out, and what is rising?",
        tuple(SECTIONS),
        """concat('The history holds ', metadata.historical_observations, ' observations from ',
                  size(metadata.regions), ' markets. ', get(channel_trends, 0).channel_name,
                  ' had the most videos on one chart: ', get(channel_trends, 0).unique_videos, ' in ',
                  get(channel_trends, 0).region_code, '.')""",
    ),
    "rising_videos": Topic(
        "Which videos are rising most, and what are their chances of staying on the chart?",
        ("rising_videos",),
        """concat('The strongest riser on ', metadata.prediction_date, ' is "',
                  coalesce(get(rising_videos, 0).video_title, get(rising_videos, 0).id), '", up ',
                  get(rising_videos, 0).rank_movement, ' places to rank ', get(rising_videos, 0).trending_rank,
                  ' in ', get(rising_videos, 0).region_code, '.')""",
    ),
    "market_comparison": Topic(
        "How do the markets differ, and how do videos that cross markets compare with local ones?",
        ("regional_trends", "category_trends", "global_vs_regional"),
        """concat('A market saw between ', array_min(regional_trends.unique_videos), ' and ',
                  array_max(regional_trends.unique_videos), ' different videos, from between ',
                  array_min(regional_trends.unique_channels), ' and ',
                  array_max(regional_trends.unique_channels), ' channels.')""",
    ),
}

_THREE_SECTION_INSTRUCTION = " Answer under three headings: what stands out, the evidence for it, and what to watch next."
_SCORED_RISING_VIDEOS = "filter(rising_videos, video -> video.probability IS NOT NULL)"

# Executive brief topics, keyed by lens.
LENSES = {
    lens: topic._replace(question=topic.question + _THREE_SECTION_INSTRUCTION)
    for lens, topic in {
        "overall": TOPICS["trend_summary"],
        "momentum": TOPICS["rising_videos"]._replace(
            question="Which videos are gaining ranks and views fastest?"
        ),
        "prediction": Topic(
            "Which of the rising videos are likely to stay on their chart tomorrow, and which are at risk?",
            ("rising_videos",),
            f"""concat('The model expects ', size(filter(rising_videos, video -> video.prediction = 1)), ' of the ',
                       nullif(size({_SCORED_RISING_VIDEOS}), 0), ' scored risers to stay on their chart tomorrow.')""",
        ),
        "regional": TOPICS["market_comparison"],
    }.items()
}

# Maximum markets per prompt. Bounds the prompt size, since the package grows with the number of markets.
MAX_MARKETS = 25

NO_EVIDENCE = "The fact package holds nothing on this."


def prompt(
    question: str,
    sections: tuple[str, ...] = tuple(SECTIONS),
    max_markets: int = MAX_MARKETS,
) -> Column:
    """Build the prompt for a question as a column expression over the fact package.

    If there are more than ``max_markets`` markets, keep those with the most observations and add a truncation notice.
    """
    sorted_markets_sql = "array_sort(regional_trends, (left, right) -> int(sign(right.observations - left.observations)))"
    is_truncated = size("regional_trends") > max_markets
    top_markets = when(
        is_truncated, F.slice(expr(sorted_markets_sql), 1, max_markets)
    ).otherwise(col("regional_trends"))
    context = struct(
        col("metadata")
        .withField("regions", top_markets["region_code"])
        .alias("metadata"),
        *[
            top_markets.alias(name) if name == "regional_trends" else name
            for name in sections
        ],
    )
    truncation_notice = format_string(
        f"Only the {max_markets} largest of %d markets are listed.",
        size("regional_trends"),
    )
    parts = [
        lit(INSTRUCTIONS),
        to_json(context, JSON_OPTIONS),
        when(is_truncated, truncation_notice),
        lit(question),
    ]
    return concat_ws("\n\n", *parts)


def generate_briefs(
    package: DataFrame,
    language_model: Callable[[str], str] | None = None,
    topics: Mapping[str, Topic] = TOPICS,
    max_markets: int = MAX_MARKETS,
) -> DataFrame:
    """Return one row per topic with its prompt, brief text and ``author`` (template or language model)."""
    topic_structs = [
        struct(
            lit(name).alias("topic"),
            lit("template" if language_model is None else "language_model").alias(
                "author"
            ),
            coalesce(expr(topic.sentence), lit(NO_EVIDENCE)).alias("brief"),
            prompt(topic.question, topic.sections, max_markets).alias("prompt"),
        )
        for name, topic in topics.items()
    ]
    briefs = package.select(inline(array(*topic_structs)))
    if language_model is None:
        return briefs
    # Call the model once per topic on the driver, because Spark may run a task more than once.
    response_exprs = [
        when(
            col("topic") == row.topic, _call_language_model(language_model, row.prompt)
        )
        for row in briefs.select("topic", "prompt").collect()
    ]
    return briefs.withColumn("brief", coalesce(*response_exprs))


def answer_question(
    package: DataFrame, question: str, language_model: Callable[[str], str]
) -> str:
    """Answer an ad hoc question about a fact package using a language model."""
    return _call_language_model(
        language_model, package.select(prompt(question)).first()[0]
    )


def _call_language_model(language_model: Callable[[str], str], prompt_text: str) -> str:
    response = (language_model(prompt_text) or "").strip()
    if not response:
        raise RuntimeError("The language model returned no text.")
    return response
