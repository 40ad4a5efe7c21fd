import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from tailwake.llm import queries
from tailwake.llm.token_counts import count_tokens
from tailwake.llm.tokenizer import Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    with_conflicting_columns,
)
from tests.support import query, collect_sorted_rows

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


@cache
def library_count(name: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    encoder = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(encoder.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", VOCABULARIES)
def test_counts_match_tokenizer_library(spark, tmp_path, name):
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = [
        (n, len(text.encode()), library_count(name)(text), False) for n, text in texts
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_rows(
        count_tokens(docs, Tokenizer.load(name), str(tmp_path))
    ) == in_order(expected)


def test_per_word_counting_matches_full_text_encoding():
    parts = [
        *"  \n\n\t\r\x85\u00a0\u2003\x1cab1'.é×ж漢🚚",
        "'s",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    counts = Tokenizer.load(VOCABULARIES[0]).counter()(
        pa.array(["sliced off", *texts])[1:]
    )
    assert list(counts) == list(map(library_count(VOCABULARIES[0]), texts))


def test_only_distinct_misses_are_added_to_the_cache(spark, tmp_path):
    def count_and_get_cache_stats(
        name: str, *texts: str | None
    ) -> tuple[list[bool], int]:
        docs = documents(spark, list(enumerate(texts)))
        counts = collect_sorted_rows(
            count_tokens(docs, Tokenizer.load(name), str(tmp_path))
        )
        assert [row[2] for row in counts] == [
            library_count(name)(text or "") for text in texts
        ]
        return [row[3] for row in counts], spark.read.parquet(str(tmp_path)).count()

    byte_vocab, word_vocab, _ = VOCABULARIES
    assert count_and_get_cache_stats(byte_vocab, "one", "one", None, "") == (
        [False] * 4,
        2,
    )
    assert count_and_get_cache_stats(byte_vocab, "one", "ONE", "") == (
        [True, False, True],
        3,
    )
    assert count_and_get_cache_stats(byte_vocab, "ONE") == ([True], 3)
    assert count_and_get_cache_stats(word_vocab, "one") == ([False], 4)


def test_warm_cache_skips_encoding(spark, small_dir, tmp_path, monkeypatch):
    reference_count = library_count(queries.VOCABULARY)
    docs = query(small_dir, "SELECT doc_id, text FROM documents ORDER BY 1").to_pylist()
    sizes = [
        (doc["doc_id"], len(doc["text"].encode()), reference_count(doc["text"]))
        for doc in docs
    ]
    expected = [(*row, row[2] > 512) for row in sizes]
    assert (
        collect_sorted_rows(queries.token_counts(spark, small_dir, str(tmp_path)))
        == expected
    )
    monkeypatch.delattr("tailwake.llm.token_counts._encode")
    assert (
        collect_sorted_rows(queries.token_counts(spark, small_dir, str(tmp_path)))
        == expected
    )


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="neither"):
        Tokenizer.load("ranks.txt", "anywhere")
