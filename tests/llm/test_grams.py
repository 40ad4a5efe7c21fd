from collections import Counter

import numpy as np
import pyarrow as pa

from tailwake.llm.grams import END, START, NgramCounter, iter_char_ngrams, hash_words
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, tokenize_words


def test_hashes_match_if_and_only_if_words_match():
    texts = [text or "" for _, text, *_ in EDGE_CASE_ROWS]
    hashes, offsets = hash_words(pa.array(["sliced off", *texts])[1:])
    words = [word for text in texts for word in tokenize_words(text)]
    assert list(np.diff(offsets)) == [len(tokenize_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_counts_one_ngram_ending_at_each_character():
    texts = ["", "é🚚", LONG_TEXT, "kalo"]
    group_ids = np.array([0, 1, 1, 0])
    counter = NgramCounter(3, ["first", "second"])
    expected = [Counter(), Counter()]
    for ngrams, rows, text_indices in iter_char_ngrams(texts, 3):
        counter.add(ngrams, rows, group_ids[text_indices])
    for text, group_id in zip(texts, group_ids):
        padded = 2 * START + text + END
        expected[group_id].update(padded[n : n + 3] for n in range(len(text) + 1))

    result = pa.Table.from_batches(counter.to_batches()).sort_by("gram").to_pydict()
    assert result["gram"] == sorted(expected[0] | expected[1])
    for name, counts in zip(["first", "second"], expected):
        assert result[name] == [counts[ngram] for ngram in result["gram"]]
