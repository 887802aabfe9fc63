"""Apply a corpus operator to the tables in a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from fieldlake.llm import queries
from fieldlake.session import build_session

COMMANDS = {
    "quality": queries.document_quality,
    "contamination": queries.benchmark_contamination,
    "token-counts": queries.token_counts,
    "near-duplicates": queries.near_duplicate_groups,
    "dedup-lines": queries.deduplicated_lines,
    "encode": queries.sampled_segmentations,
    "toxicity": queries.toxicity_scores,
    "dedup-passages": queries.deduplicated_passages,
    "secrets": queries.secret_spans,
    "languages": queries.document_languages,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder with documents.parquet"
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
    options = parser.parse_args(argv)
    spark = build_session(f"fieldlake {options.command}")
    COMMANDS[options.command](spark, options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
