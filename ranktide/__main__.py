"""Entry point for ``python -m ranktide``."""

from ranktide.cli import main

main()
