"""Parse Turtle documents from any serializer. Parsing runs per partition, without a shuffle."""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, count
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tailwake.operators.graph.mapping import RDF_TYPE, XSD
from tailwake.operators.graph.triples import TRIPLE_SCHEMA

_RDF = RDF_TYPE.removesuffix("type")
_NUMBER = re.compile(
    r"[+-]?(?:\d+\.\d*[eE][+-]?\d+|\d*\.?\d+(?:[eE][+-]?\d+)?)", re.ASCII
)
_TOKEN_KINDS = (
    # Fast path: match the most common tokens before trying the slower, general patterns.
    r"[a-z]++:[A-Za-z0-9_]++(?=\s)|[;,]|[.a](?=\s)",
    r"(?:[^\W\d][\w.-]*+)?:(?:[\w:%-]++|\\.|\.+(?=[\w:%\\-]))*+",
    r'<[^<>"{}|^`\x00-\x20]*+>',
    *(rf"{q * 3}(?:{q}{{0,2}}(?:[^{q}\\]|\\.))*+{q * 3}" for q in "\"'"),
    *(rf"{q}(?:[^{q}\\\r\n]++|\\.)*+{q}" for q in "\"'"),
    _NUMBER.pattern,
    r"@?[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^|\S|\Z",
)
_TOKEN = re.compile(rf"\s*+(?:#[^\r\n]*+\s*+)*+({'|'.join(_TOKEN_KINDS)})")
_ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8})|(.))")
_ESCAPE_TO_CHAR = dict(zip("tbnrf\"'\\", "\t\b\n\r\f\"'\\"))
# Cache limits: resolved IRIs per scope (a base and set of prefixes), and scopes per Python worker.
_MAX_CACHED_IRIS = 20_000
_MAX_CACHED_SCOPES = 8
_DOCUMENT_BATCH_SIZE = 250


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse ``turtle`` and return each ``doc_name`` with its distinct ``triples`` or an ``error``.

    A literal's ``datatype`` is null for plain text, or its @-prefixed language tag if it has one.
    ``places`` maps each predicate to its indices in ``triples``, so consumers can avoid a scan.
    """
    schema = (
        f"doc_name string, triples array<struct<{TRIPLE_SCHEMA}>>, error string, "
        "places map<string, array<int>>"
    )
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def parse_document(doc_name: str, content: bytes | None) -> tuple:
        try:
            triples = _TurtleParser((content or b"").decode("utf-8-sig")).read()
        except (ValueError, RecursionError) as error:
            return doc_name, None, f"malformed: {error}", None
        indices_by_predicate = {}
        for i, triple in enumerate(triples):
            indices_by_predicate.setdefault(triple[1], []).append(i)
        return doc_name, triples, None, indices_by_predicate

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batched(
                map(parse_document, *batch.to_pydict().values()), _DOCUMENT_BATCH_SIZE
            ):
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return documents.selectExpr("doc_name", "binary(turtle) AS turtle").mapInArrow(
        parse_batches, schema
    )


class _IriCache(dict):
    """Lazily populated token-to-IRI cache for one base and set of prefixes."""

    def __init__(self, base: str, prefixes: dict[str, str]):
        self._base, self._prefixes = base, prefixes

    def __missing__(self, token: str) -> str:
        iri = _resolve_iri(token, self._base, self._prefixes)
        if len(self) >= _MAX_CACHED_IRIS:
            self.clear()
        if not token.startswith("_:"):
            self[token] = iri
        return iri


@lru_cache(_MAX_CACHED_SCOPES)
def _get_iri_cache(base: str, *prefixes: tuple[str, str]) -> _IriCache:
    """Return the IRI cache shared by documents that declare the same base and prefixes."""
    return _IriCache(base, dict(prefixes))


class _TurtleParser:
    def __init__(self, text: str):
        self._ahead = ["", *reversed(_TOKEN.findall(text))]
        self._base = ""
        self._prefixes = {}
        self._names = None
        self._triples = {}
        self._blank_nodes = (f"_: {node_id}" for node_id in count())

    def read(self) -> list[tuple]:
        tokens = self._ahead
        while token := tokens[-1]:
            if token in ("@prefix", "@base") or token.lower() in ("prefix", "base"):
                self._directive(tokens.pop())
                continue
            if self._names is None:
                self._names = _get_iri_cache(self._base, *self._prefixes.items())
            subject = (
                self._names[tokens.pop()] if token in self._names else self._node()
            )
            if token != "[" or tokens[-1] != ".":
                self._properties(subject)
            self._expect(".")
        return list(self._triples)

    def _takes(self, token: str) -> bool:
        return self._ahead[-1] == token and bool(self._ahead.pop())

    def _expect(self, token: str) -> None:
        if (found := self._ahead.pop()) != token:
            raise ValueError(f"expected '{token}' at {found!r:.40}")

    def _directive(self, keyword: str) -> None:
        if keyword.lower().endswith("base"):
            self._base = _resolve_iri(self._ahead.pop(), self._base, self._prefixes)
        else:
            prefix = self._ahead.pop()
            self._prefixes[prefix] = _resolve_iri(
                self._ahead.pop(), self._base, self._prefixes
            )
        self._names = None
        if keyword.startswith("@"):
            self._expect(".")

    def _properties(self, subject: str) -> None:
        tokens = self._ahead
        iri_cache = self._names
        triples = self._triples
        while True:
            verb = tokens.pop()
            predicate = RDF_TYPE if verb == "a" else iri_cache[verb]
            while True:
                if tokens[-1] in iri_cache:
                    triples[
                        subject, predicate, iri_cache[tokens.pop()], False, None
                    ] = None
                else:
                    triples[subject, predicate, *self._object()] = None
                if tokens[-1] != ",":
                    break
                tokens.pop()
            if tokens[-1] != ";":
                return
            while tokens[-1] == ";":
                tokens.pop()
            if tokens[-1] in (".", "]"):
                return

    def _object(self) -> tuple[str, bool, str | None]:
        token = self._ahead[-1]
        if len(token) > 1 and token[0] in "\"'":
            n_quotes = 3 if len(token) > 2 and token[1] == token[0] else 1
            text = _unescape(self._ahead.pop()[n_quotes:-n_quotes])
            datatype = None
            if self._takes("^^"):
                datatype = self._names[self._ahead.pop()]
            elif self._ahead[-1].startswith("@"):
                datatype = self._ahead.pop().lower()
            return text, True, None if datatype == f"{XSD}string" else datatype
        if token in ("true", "false"):
            return self._ahead.pop(), True, f"{XSD}boolean"
        if _NUMBER.fullmatch(token):
            xsd_type = (
                "double"
                if "e" in token.lower()
                else "decimal" if "." in token else "integer"
            )
            return self._ahead.pop(), True, XSD + xsd_type
        return self._node(), False, None

    def _node(self) -> str:
        if self._takes("["):
            node = next(self._blank_nodes)
            if not self._takes("]"):
                self._properties(node)
                self._expect("]")
            return node
        if self._takes("("):
            items, rest = [], f"{_RDF}nil"
            while not self._takes(")"):
                items.append(self._object())
            for item, node in zip(reversed(items), self._blank_nodes):
                self._triples[node, f"{_RDF}first", *item] = None
                self._triples[node, f"{_RDF}rest", rest, False, None], rest = None, node
            return rest
        token = self._ahead.pop()
        return token if token.startswith("_:") else self._names[token]


def _resolve_iri(token: str, base: str, prefixes: dict[str, str]) -> str:
    if len(token) > 1 and token[0] == "<":
        iri = _unescape(token[1:-1])
        address, separator, fragment = iri.partition("#")
        return iri if ":" in address else urljoin(base, address) + separator + fragment
    prefix, colon, local_name = token.partition(":")
    if not colon or prefix + colon not in prefixes:
        raise ValueError(f"expected an IRI or a known prefix at {token!r:.40}")
    return prefixes[prefix + colon] + local_name.replace("\\", "")


def _unescape(text: str) -> str:
    def decode_escape(escape: re.Match) -> str:
        if escape[3] and escape[3] not in _ESCAPE_TO_CHAR:
            raise ValueError(f"unknown escape {escape[0]!r}")
        return (
            _ESCAPE_TO_CHAR[escape[3]]
            if escape[3]
            else chr(min(int(escape[0][2:], 16), 2**30))
        )

    if "\\" not in text:
        return text
    # Some serializers escape a character as a surrogate pair; the UTF-16 round trip combines it.
    return (
        _ESCAPE.sub(decode_escape, text)
        .encode("utf-16", "surrogatepass")
        .decode("utf-16")
    )
