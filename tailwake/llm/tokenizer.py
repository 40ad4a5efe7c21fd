"""Token counting using a ``tokenizers`` or ``sentencepiece`` vocabulary file."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from tailwake.llm.grams import lengths_to_offsets, slice_by_bytes

TokenCounter = Callable[[pa.Array], np.ndarray]

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_BATCH_BYTES = 2**16


@dataclass(frozen=True)
class Tokenizer:
    """Vocabulary file contents, serialized with tasks so executors do not need a local copy."""

    library: str
    content: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Load a .json or .model file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{name} is neither a .json nor a .model vocabulary")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    def digest(self) -> str:
        """Hash everything that determines token counts: the vocabulary and the library version."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def counter(self) -> TokenCounter:
        """Build a per-text token counter with special tokens, truncation and padding disabled."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return partial(_count_encoded, partial(processor.encode, num_threads=1))

        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = tokenizers.Tokenizer.from_buffer(self.content)
        encoder.no_truncation()
        encoder.no_padding()
        encode = partial(encoder.encode_batch_fast, add_special_tokens=False)
        count = partial(_count_encoded, encode)
        can_split = _can_split_on_spaces(json.loads(self.content))
        return partial(_count_by_word, count) if can_split else count


def _count_encoded(encode: Callable[[list[str]], list], texts: pa.Array) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    for batch_slice in slice_by_bytes(texts, _BATCH_BYTES):
        counts[batch_slice] = list(map(len, encode(texts[batch_slice].to_pylist())))
    return counts


def _can_split_on_spaces(config: dict) -> bool:
    """Check whether splitting text before each run of whitespace leaves its encoding unchanged.

    This holds for the byte-level pre-tokenizer regex, provided no earlier step modifies the text.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config.get("added_tokens", [])
        )
    )


def _count_by_word(count: TokenCounter, texts: pa.Array) -> np.ndarray:
    """Count tokens per text, encoding each distinct word (with leading whitespace) only once."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    raw_bytes = np.frombuffer(data, np.uint8, offsets[-1])

    space_offsets = (
        np.flatnonzero((raw_bytes[2:] == ord(" ")) | (raw_bytes[2:] == ord("\n"))) + 2
    )
    prev = raw_bytes[space_offsets - 1]
    lead = raw_bytes[space_offsets - 2]
    # Neither visible ASCII nor the range U+00C0 to U+07FF contains whitespace.
    ends_word = ((prev > 0x20) & (prev < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
    boundaries = np.sort(np.concatenate([offsets, space_offsets[ends_word]]))

    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    dict_encoded = words.dictionary_encode()
    cumulative_counts = lengths_to_offsets(
        count(dict_encoded.dictionary)[dict_encoded.indices]
    )
    return np.diff(cumulative_counts[np.searchsorted(boundaries, offsets)])
