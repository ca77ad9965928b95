"""Command-line entry point for the corpus queries: ``python -m ranktide.llm``."""

from ranktide.cli import build_parser, main
from ranktide.llm import queries
from ranktide.registry import discover_entry_points

PARSER = build_parser(
    discover_entry_points([queries]),
    "ranktide.llm",
    "Turning a web crawl into training data.",
)

if __name__ == "__main__":
    main(parser=PARSER)
