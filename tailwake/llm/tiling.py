"""Greedy string tiling of two word sequences, with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from tailwake.llm.grams import HASH_BASE

_INITIAL_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    item_start: int
    text_start: int
    n_words: int


def greedy_string_tiling(
    item: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Build tiles by repeatedly marking the longest unmarked match of at least ``min_match`` words.

    Tiles never overlap in either sequence and may appear in any order. Ties in match length are
    broken by the earliest position in ``item``, then the earliest position in ``text``.
    """
    item, text, tiles = list(item), list(text), []
    length = max(min(_INITIAL_SEARCH_LENGTH, len(item)), min_match)
    while True:
        heap = [
            (-match.n_words, match)
            for match in _find_maximal_matches(item, text, length)
        ]
        heapq.heapify(heap)
        while heap:
            _, match = heapq.heappop(heap)
            submatches = list(_unmarked_parts(item, text, match))
            if submatches == [match]:
                tiles.append(match)
                for offset in range(match.n_words):
                    item[match.item_start + offset] = text[
                        match.text_start + offset
                    ] = None
                continue
            for submatch in submatches:
                if submatch.n_words >= length:
                    heapq.heappush(heap, (-submatch.n_words, submatch))
        if length == min_match:
            return tiles
        length = max(length // 2, min_match)


def _words_match(item: list, text: list, i: int, t: int) -> bool:
    """Check that both indices are in bounds and hold the same unmarked (non-None) word."""
    return (
        0 <= i < len(item)
        and 0 <= t < len(text)
        and item[i] is not None
        and item[i] == text[t]
    )


def _find_maximal_matches(item: list, text: list, min_length: int) -> Iterator[Tile]:
    """Yield all matches of at least ``min_length`` unmarked words that cannot be extended."""
    starts_by_hash = defaultdict(list)
    for i, window_hash in _rolling_hashes(item, min_length):
        starts_by_hash[window_hash].append(i)
    if not starts_by_hash:
        return
    for t, window_hash in _rolling_hashes(text, min_length):
        for i in starts_by_hash.get(window_hash, ()):
            if _words_match(item, text, i - 1, t - 1):
                continue
            n_words = 0
            while _words_match(item, text, i + n_words, t + n_words):
                n_words += 1
            if n_words >= min_length:
                yield Tile(i, t, n_words)


def _rolling_hashes(words: list, window_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of each window of unmarked words."""
    outgoing_weight = pow(HASH_BASE, window_size, 2**64)
    window_hash = run_length = 0
    for end, word in enumerate(words):
        if word is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            words[end - window_size] * outgoing_weight
            if run_length > window_size
            else 0
        )
        window_hash = (window_hash * HASH_BASE + word - outgoing_term) % 2**64
        if run_length >= window_size:
            yield end - window_size + 1, window_hash


def _unmarked_parts(item: list, text: list, match: Tile) -> Iterator[Tile]:
    i, t, n_words = match
    for unmarked, offsets in groupby(
        range(n_words), lambda n: _words_match(item, text, i + n, t + n)
    ):
        if unmarked:
            first, *rest = offsets
            yield Tile(i + first, t + first, 1 + len(rest))
