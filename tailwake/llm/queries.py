"""Jobs that apply the text operators to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwake.llm.decontamination import find_contamination
from tailwake.llm.exact_dedup import find_exact_duplicates, text_digest
from tailwake.llm.language_id import LanguageModel
from tailwake.llm.mixing import assign_round_robin_weights, plan_mix
from tailwake.llm.quality import evaluate_quality
from tailwake.llm.simhash import find_near_duplicates
from tailwake.llm.stupid_backoff import backoff_scores
from tailwake.llm.token_counts import count_tokens
from tailwake.llm.tokenizer import Tokenizer
from tailwake.llm.toxicity import ToxicityModel, get_labelled_texts
from tailwake.runtime.workspace import resolve_output_folder
from tailwake.sources.tables import read_table_with_inferred_schema

SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out word trigram model."""
    return backoff_scores(read_table_with_inferred_schema(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report its highest item coverage."""
    docs, benchmark = (
        read_table_with_inferred_schema(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    n_tiles = F.coalesce(F.array_size("tiles"), F.lit(0)).alias("n_tiles")
    return (
        find_contamination(docs, benchmark)
        .select("*", n_tiles)
        .drop("tiles", "row_key")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    vocabulary: str = VOCABULARY,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length.

    Pass ``cache_dir`` to persist the counts across runs. Otherwise, the cache starts empty.
    """
    counts = count_tokens(
        read_table_with_inferred_schema(spark, data_dir, "documents"),
        Tokenizer.load(vocabulary, tokenizer_dir),
        resolve_output_folder(spark, cache_dir),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_table_with_inferred_schema(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, the document to keep and the text digest."""
    docs = read_table_with_inferred_schema(spark, data_dir, "documents")
    return find_exact_duplicates(docs, text_digest().alias("text_sha256"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, holding out a third of the ids from training."""
    docs = read_table_with_inferred_schema(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    predictions = LanguageModel.fit(docs.filter(~held_out)).identify(docs)
    n_languages = F.size("languages").alias("n_languages")
    return predictions.select("doc_id", held_out, "lang_pred", "score", n_languages)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it passes."""
    docs = read_table_with_inferred_schema(spark, data_dir, "documents")
    return evaluate_quality(docs, load_trusted_ids(spark, data_dir)).drop("row_key")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict toxicity probability per document, holding out a fifth of the ids from training."""
    docs, labels = (
        read_table_with_inferred_schema(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    held_out = _is_held_out(5, 0)
    model = ToxicityModel.fit(get_labelled_texts(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select("doc_id", held_out, "score", predicted)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicates(
        read_table_with_inferred_schema(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids of documents that ``labels`` rates as high quality and never as low quality."""
    ratings = read_table_with_inferred_schema(spark, data_dir, "labels").groupBy(
        "doc_id"
    )
    return (
        ratings.agg(F.min("quality").alias("quality"))
        .filter("quality = 1")
        .select("doc_id")
    )


def _is_held_out(modulus: int, remainder: int) -> Column:
    """Flag holdout rows by the CRC-32 of the id, so the split is reproducible in any engine.

    Null ids are never held out.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % modulus).eqNullSafe(remainder).alias("held_out")
