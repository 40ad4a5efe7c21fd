"""Run one text job on a folder of tables: ``python -m tailwake.llm <job>``."""

import argparse
from collections.abc import Sequence

from tailwake.llm import queries
from tailwake.runtime.session import build_session
from tailwake.sources.tables import write_table

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_verdicts,
        queries.exact_copies,
        queries.near_copies,
        queries.benchmark_leaks,
        queries.source_mix,
        queries.language_model_scores,
        queries.predicted_languages,
        queries.toxicity_scores,
        queries.token_counts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tailwake.llm", description="Text jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output", required=True, help="folder for the table 'result'"
        )
        if job is queries.token_counts:
            subparser.add_argument(
                "--cache-dir", help="folder that keeps the counts for later runs"
            )
            subparser.add_argument(
                "--vocabulary",
                default=queries.VOCABULARY,
                help="name of a file in TOKENIZER_DIR",
            )
    args = vars(parser.parse_args(argv))
    job, data, output = (args.pop(name) for name in ("job", "data", "output"))
    write_table(JOBS[job](build_session(), data, **args), f"{output}/result")


if __name__ == "__main__":
    main()
