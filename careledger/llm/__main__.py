"""CLI entry point for the corpus queries: ``python -m careledger.llm --help``."""

from careledger.catalog import collect_queries
from careledger.cli import main
from careledger.llm import queries

if __name__ == "__main__":
    main(commands=collect_queries(queries))
