"""Entry point for the corpus commands. Run with `python -m tillhouse.llm` or pass this file to spark-submit."""

from tillhouse.llm.cli import main

main()
