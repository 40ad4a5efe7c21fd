"""Small test corpora for the text operators. All words and sentences are synthetic."""

import random
import unicodedata
from pathlib import Path

import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn int, role string, text string",
}
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po va de".split(),
    "bb": "sch ürg eif zwo änd krü öst pfl".split(),
    "cc": "да ни ко ру ме ст ол жи".split(),
}
# Column names that collide with the operators' own columns or require quoting.
CONFLICTING_COLUMNS = (
    *"row row_key key place rank kept keep_id group_size length prefix digest may_match".split(),
    *"fingerprint component_id size weight target taken copies node block gram half count".split(),
    *"trusted perplexity threshold score label n_tokens n_bytes content_digest coverage".split(),
    *(
        "item_id",
        "seed",
        "lang_pred",
        "stretch",
        "first",
        "_word",
        "_start",
        "a.b",
        "two words",
    ),
)


def generate_text(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(n_words))
    return " ".join(map("".join, words))


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(
        r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFKC", text or "").lower()
    )


LONG_TEXT = generate_text(0, 150_000)
EDGE_CASE_ROWS = [
    (1, None, "aa", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n\x0b", "aa", None),
    (4, "!!! ... 🚚", "aa", "web"),
    (5, "Kalo", "aa", ""),
    (6, "kALO", "bb", "books"),
    (7, "ÄND\u00a0ﬁ \x00\x02\x03 e\u0301 <|endoftext|>  \n\n x's", "bb", "books"),
    (8, LONG_TEXT, "aa", "books"),
    (9, "x" * 300_000, "aa", "web"),
    (10, generate_text(10), "aa", "web"),
    (10, generate_text(10), "aa", "web"),
    (10, generate_text(11), "aa", "web"),
    (-(2**63), generate_text(12, lang="cc"), "cc", "wiki"),
    (None, generate_text(13), "aa", "web"),
    (None, generate_text(10), None, None),
    (None, None, None, None),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame, using defaults where a row omits `lang` or `source`."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def in_order(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first to match `collect_sorted_rows`."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write every corpus table as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
