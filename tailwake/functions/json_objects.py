"""Strict JSON object parsing without the size limits of Spark's built-in parser."""

import json
import re
from collections.abc import Mapping
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)


def extract_scalar_fields(payload: Column, is_text: Mapping[str, bool]) -> Column:
    """Extract fields from a binary payload as an array, or null if it is not a single JSON object.

    Fields mapped to true in ``is_text`` return their string value. Fields mapped to false return
    the literal text of their number or boolean. Missing fields and type mismatches return null.
    """

    def extract_fields(content: bytes) -> list[bytes | None] | None:
        try:
            record = _parse_top_level(content.decode())
        except ValueError:
            return None
        if not isinstance(record, dict):
            return None
        return [
            _scalar_to_bytes(record.get(name), as_text)
            for name, as_text in is_text.items()
        ]

    @F.arrow_udf("array<string>")
    def parse(payloads: pa.Array) -> pa.Array:
        parsed = (
            extract_fields(content) if content else None
            for content in payloads.to_pylist()
        )
        return pa.array(parsed, pa.list_(pa.string()))

    return parse(payload)


def _parse_top_level(text: str) -> object:
    """Parse JSON, validating nested containers innermost first and replacing them with null."""
    stack = [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([token])
        elif token in ("]", "}") and len(stack) > 2:
            _parse_json("".join([*stack.pop(), token]))
            stack[-1].append(" null ")
        else:
            stack[-1].append(token)
    if len(stack) > 2:
        raise ValueError("a nested value is not closed")
    return _parse_json("".join(chain(*stack)))


def _parse_json(text: str) -> object:
    """Parse JSON, keeping numeric literals as bytes. ``int`` rejects NaN and infinities."""
    return json.loads(
        text, parse_int=str.encode, parse_float=str.encode, parse_constant=int
    )


def _scalar_to_bytes(value: object, as_text: bool) -> bytes | None:
    match value:
        case str() if as_text:
            return value.encode(errors="replace")
        case bool() if not as_text:
            return json.dumps(value).encode()
        case bytes() if not as_text:
            return value
    return None
