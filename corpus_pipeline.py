"""From raw documents to a training mix: filter, de-duplicate, decontaminate and weigh.

Each stage takes the previous stage's output and the input table directory, from which the quality
filter reads ``labels`` and decontamination reads ``benchmark``. Stages preserve all input columns.
The final stage upsamples or downsamples documents and numbers the copies in ``copy``.

The first stage drops null and empty texts, and the second drops duplicate rows. Null ids, languages
and sources are treated as regular values. Empty input produces an empty mix.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tailwake.llm.decontamination import drop_contaminated
from tailwake.llm.exact_dedup import drop_exact_duplicates
from tailwake.llm.mixing import assign_round_robin_weights, mix_sources
from tailwake.llm.quality import drop_low_quality
from tailwake.llm.queries import SOURCE_WEIGHTS, load_trusted_ids
from tailwake.llm.simhash import drop_near_duplicates
from tailwake.runtime.session import build_session
from tailwake.runtime.workspace import materialize_with_cleanup, drop_scratch_tables
from tailwake.sources.tables import read_table_with_inferred_schema, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty texts and texts far less predictable than trusted text in the same language."""
    return drop_low_quality(docs, load_trusted_ids(spark, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order."""
    return drop_contaminated(
        docs, read_table_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so word counts follow the source weights."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table_with_inferred_schema(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_output = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        drop_scratch_tables(docs)
        docs = stage_output
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", required=True, help="folder in which to store the table 'mix'"
    )
    args = parser.parse_args()
    write_table(run(build_session(), args.data), f"{args.output}/mix")


if __name__ == "__main__":
    main()
