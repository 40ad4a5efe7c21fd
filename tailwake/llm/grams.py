"""Words and n-grams of many texts at once, as NumPy arrays, for use inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

# Control characters that pad a text. Where a text holds them itself, they are read as U+FFFD.
START, END = "\x02", "\x03"
# The base of the polynomial hashes: 2**64 over the golden ratio, which is odd.
HASH_BASE = 0x9E3779B97F4A7C15

_WINDOW_CHARS = 2**18
_NGRAM_BATCH_SIZE = 2**16
# The code points from which UTF-8 takes two, three and four bytes.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
_WORD_SEPARATOR = r"[^\pL\pM\pN]+"


def slice_by_bytes(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Cut an array of texts into runs of about ``n_bytes``. No text is cut."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // n_bytes, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Batches with about ``n_bytes`` of ``text`` each, which bounds the arrays made from them."""
    for batch in batches:
        yield from (batch[run] for run in slice_by_bytes(batch["text"], n_bytes))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sliding_windows(symbols: np.ndarray, length: int) -> np.ndarray:
    """A view with one row for each run of ``length`` symbols."""
    if len(symbols) < length:
        return np.empty((0, length), symbols.dtype)
    return sliding_window_view(symbols, length)


def hash_rows(grams: np.ndarray) -> np.ndarray:
    """The Karp-Rabin hash of each row, modulo 2**64. Its high bits are the best mixed."""
    hashes = np.ones(len(grams), np.uint64)
    for symbols in grams.T:
        hashes += symbols
        hashes *= np.uint64(HASH_BASE)
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, and the offsets at which each text's words start.

    Words are runs of letters, marks and digits, in lower case and Unicode normal form KC. That
    work is done once for each distinct string between blanks.
    """
    strings = pc.ascii_split_whitespace(texts)
    coded = strings.flatten().dictionary_encode()
    plain = pc.utf8_lower(pc.utf8_normalize(coded.dictionary, "NFKC"))
    parts = pc.split_pattern_regex(plain, _WORD_SEPARATOR)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = (
        parts.values.filter(is_word)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    per_string = pa.LargeListArray.from_arrays(
        lengths_to_offsets(is_word)[parts.offsets], hashes
    )
    in_order = per_string.take(coded.indices)
    return in_order.flatten().to_numpy(), in_order.offsets.to_numpy()[strings.offsets]


def iter_char_ngrams(
    texts: Sequence[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The n-gram that ends at each character of the texts and at each text's `END`.

    Yields ``(grams, rows, owners)`` for a bounded stretch at a time, however long a text is:
    ``grams[rows]`` are the n-grams as code points, and ``owners`` the positions of their texts.
    """
    padding = START * (order - 1)
    cleaned = (text.replace(START, "\ufffd").replace(END, "\ufffd") for text in texts)
    joined = "".join(padding + text + END for text in cleaned)
    bounds = lengths_to_offsets([len(text) + 1 for text in texts])
    n_done = 0
    for start in range(0, len(joined) - len(padding), _WINDOW_CHARS):
        stretch = joined[start : start + _WINDOW_CHARS + len(padding)]
        grams = sliding_windows(
            np.frombuffer(stretch.encode("utf-32-le"), "<u4"), order
        )
        rows = np.flatnonzero(grams[:, -1] != ord(START))
        shares = np.diff(bounds.clip(n_done, n_done + len(rows)))
        n_done += len(rows)
        yield grams, rows, np.repeat(np.arange(len(texts)), shares)


def ngrams_to_strings(grams: np.ndarray) -> pa.Array:
    """Rows of code points as strings."""
    content = grams.tobytes().decode("utf-32-le").encode()
    widths = 1 + np.searchsorted(_UTF8_LENGTH_BOUNDARIES, grams, side="right")
    offsets = lengths_to_offsets(widths.sum(axis=1)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(grams), pa.py_buffer(offsets), pa.py_buffer(content)
    )


class NgramCounter:
    """Running counts of `char_grams` in several named tallies, at about 80 bytes for each n-gram.

    N-grams that are not yet in the index wait until there are enough to pay for rebuilding it.
    """

    def __init__(self, order: int, tallies: Sequence[str]):
        self._tallies = tallies
        self._index = pd.Index([], np.uint64)
        self._grams = np.empty((0, order), np.uint32)
        self._counts = np.empty(0, np.int64)
        self._waiting = []

    def __len__(self) -> int:
        return len(self._grams)

    def add(self, grams: np.ndarray, rows: np.ndarray, tallies: np.ndarray) -> None:
        """Count each of ``grams[rows]`` in the tally of that number."""
        places = self._index.get_indexer(hash_rows(grams)[rows])
        missed = places < 0
        np.add.at(self._counts, (places * len(self._tallies) + tallies)[~missed], 1)
        self._waiting.append((grams[rows[missed]], tallies[missed]))
        if sum(len(some) for some, _ in self._waiting) >= _NGRAM_BATCH_SIZE:
            self._admit_waiting()

    def to_batches(self) -> Iterator[pa.RecordBatch]:
        """Each ``gram`` as a string, with a column per tally."""
        if self._waiting:
            self._admit_waiting()
        counts = self._counts.reshape(-1, len(self._tallies))
        for start in range(0, len(self), _NGRAM_BATCH_SIZE):
            some = slice(start, start + _NGRAM_BATCH_SIZE)
            columns = [ngrams_to_strings(self._grams[some]), *counts[some].T]
            yield pa.record_batch(columns, ["gram", *self._tallies])

    def _admit_waiting(self) -> None:
        grams, tallies = map(np.concatenate, zip(*self._waiting))
        hashes, firsts, places = np.unique(
            hash_rows(grams), return_index=True, return_inverse=True
        )
        width = len(self._tallies)
        counts = np.bincount(places * width + tallies, minlength=len(hashes) * width)
        self._index = pd.Index(np.concatenate([self._index, hashes]))
        self._grams = np.concatenate([self._grams, grams[firsts]])
        self._counts = np.concatenate([self._counts, counts])
        self._waiting = []


def hash_char_ngrams(
    texts: Sequence[str], orders: Sequence[int], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(owners, buckets)`` for all character n-grams, hashed to ``bits`` bits, in stretches."""
    for grams, rows, owners in iter_char_ngrams(texts, max(orders)):
        for order in orders:
            buckets = hash_rows(grams[:, -order:]) >> np.uint64(64 - bits)
            yield owners, buckets.view(np.int64)[rows]


def count_features(
    stretches: Iterable[tuple[np.ndarray, np.ndarray]], n_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count ``(owners, features)`` into a sparse row per text: ``(offsets, features, counts)``."""
    cells = counts = np.empty(0, np.int64)
    for owners, features in stretches:
        found, times = np.unique(owners << 32 | features, return_counts=True)
        if len(cells):
            found, places = np.unique(
                np.concatenate([cells, found]), return_inverse=True
            )
            times = np.bincount(places, np.concatenate([counts, times])).astype(
                np.int64
            )
        cells, counts = found, times
    return (
        np.searchsorted(cells, np.arange(n_texts + 1) << 32),
        cells & (2**32 - 1),
        counts,
    )
