"""Format conversations for training with a loss mask, and parse the formatted output.

Conversations are rendered in chunks with a bounded number of turns, so separate tasks can process
them. Nearly all fit in one chunk. For longer ones, concatenate the chunks in order for the full text.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from tailwake.llm.rows import text_or_empty
from tailwake.llm.templates import Output, compile_template

TURNS_PER_CHUNK = 256

INSTRUCT_TEMPLATE = """
{{- start -}}
{% for message in messages -%}
  {% if message.role == "user" -%}
    {{ user_start + message.text + user_end -}}
  {% else -%}
    {{ role_start + message.role + role_end -}}
    {% if message.role == "assistant" -%}
      {% generation %}{{ message.text }}{% endgeneration -%}
    {% else -%}
      {{ message.text -}}
    {% endif -%}
    {{ end -}}
  {% endif -%}
{% endfor -%}
{% if add_generation_prompt %}{{ role_start + "assistant" + role_end }}{% endif -%}
"""
INSTRUCT_CONTROLS = {
    "start": "<s>",
    "end": "</s>",
    "user_start": "[INST]",
    "user_end": "[/INST]",
    "role_start": "[ROLE]",
    "role_end": "[/ROLE]",
}

_INSTRUCT_TURN = re.compile(
    "{user_start}(.*?){user_end}|{role_start}(.*?){role_end}(.*?){end}".format_map(
        {name: re.escape(control) for name, control in INSTRUCT_CONTROLS.items()}
    ),
    re.DOTALL,
)
_ESCAPE_SEQUENCE = re.compile(r"\\(.)", re.DOTALL)
_SPAN_SCHEMA = StructType().add("start", "long").add("end", "long")
_RENDERED_SCHEMA = (
    StructType().add("text", "string").add("loss_spans", ArrayType(_SPAN_SCHEMA))
)
_DIGEST_BATCH_SIZE = 10_000


class ChatFormat:
    """A compiled chat template with named control tokens, escaping messages to prevent injection.

    In roles and texts, backslashes are doubled and one is inserted after the first character of
    each control token. `unescape` reverses this. ``options`` are additional template constants.
    """

    def __init__(
        self,
        template: str = INSTRUCT_TEMPLATE,
        controls: Mapping[str, str] = INSTRUCT_CONTROLS,
        **options: Any,
    ):
        if any(len(control) < 2 or "\\" in control for control in controls.values()):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        constants = {"add_generation_prompt": False, **controls, **options}
        self._template = compile_template(template, constants)
        control_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls.values()
        )
        self._risky = re.compile("|".join([r"\\", *control_patterns]))

    def escape(self, text: str) -> str:
        return self._risky.sub(r"\g<0>\\", text)

    def render(
        self, messages: Iterable[Mapping[str, str]], offset: int, n_turns: int
    ) -> Output:
        """Render messages starting at position ``offset`` in a conversation of ``n_turns`` turns."""
        output = Output()
        if offset == 0:
            self._template.head({}, output)
        for position, message in enumerate(messages, offset):
            context = {
                "message.role": self.escape(message["role"]),
                "message.text": self.escape(message["text"]),
                "loop.index0": position,
                "loop.first": position == 0,
                "loop.last": position == n_turns - 1,
            }
            self._template.turn(context, output)
            if context["loop.last"]:
                self._template.tail({}, output)
        return output


def unescape(text: str) -> str:
    return _ESCAPE_SEQUENCE.sub(r"\1", text)


def read_instruct_turns(text: str) -> Iterator[tuple[str, str]]:
    """Parse text rendered with `INSTRUCT_TEMPLATE`, yielding the role and text of each turn."""
    for match in _INSTRUCT_TURN.finditer(text):
        prompt, role, content = match.groups()
        yield (
            ("user", unescape(prompt))
            if role is None
            else (unescape(role), unescape(content))
        )


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat | None = None,
    piece_turns: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, in instruct format by default.

    Returns one row per chunk with ``conv_id``, ``first_position`` (zero-based index of its first
    turn), ``is_whole``, ``text`` and ``loss_spans`` (code point ranges included in the training
    loss). Every input row is a turn, including duplicates. Null roles and texts are treated as
    empty. Null turns sort last, with ties broken by role and then text. Rows with a null
    ``conv_id`` form one conversation.
    """
    chat_format = chat_format or ChatFormat()

    @F.arrow_udf(_RENDERED_SCHEMA)
    def render(
        messages: pa.Array, offsets: pa.Array, turn_counts: pa.Array
    ) -> pa.Array:
        chunks = zip(messages, offsets.to_pylist(), turn_counts.to_pylist())
        outputs = (
            chat_format.render(chunk.as_py(), offset, n) for chunk, offset, n in chunks
        )
        rendered = [("".join(output.parts), output.spans) for output in outputs]
        return pa.array(rendered, to_arrow_type(_RENDERED_SCHEMA))

    # Use >= because filtering on an equality would make it a join key and reshuffle the texts.
    is_whole = "size(messages) >= n_turns AS is_whole"
    return (
        _chunk_conversations(turns, piece_turns)
        .withColumn("rendered", render("messages", "first_position", "n_turns"))
        .selectExpr("conv_id", "first_position", is_whole, "rendered.*")
    )


def audit_conversations(
    chunks: DataFrame,
    read_turns: Callable[[str], Iterable[tuple[str, str]]] = read_instruct_turns,
) -> DataFrame:
    """Compute digests of formatted conversations for validation against the input turns.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` (role and text of each turn, each
    newline-terminated), ``loss_chars`` and ``loss_sha256`` (unescaped text in the loss spans), and
    ``formatted_chars``. Hashing is sequential, so the chunks of a long conversation are streamed
    through one task in order. Single-chunk conversations are not shuffled.
    """
    schema = chunks.selectExpr(
        "conv_id",
        "0L AS n_turns",
        "'' AS turns_sha256",
        "0L AS loss_chars",
        "'' AS loss_sha256",
        "0L AS formatted_chars",
    ).schema
    row_type = to_arrow_type(schema)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        conversations = groupby(rows, itemgetter("conv_id"))
        digests = (
            (conv_id, *_digest(group, read_turns)) for conv_id, group in conversations
        )
        for digest_batch in batched(digests, _DIGEST_BATCH_SIZE):
            yield pa.RecordBatch.from_struct_array(pa.array(digest_batch, row_type))

    multi_chunk = chunks.where("NOT is_whole").repartition("conv_id")
    multi_chunk_digests = multi_chunk.sortWithinPartitions(
        "conv_id", "first_position"
    ).mapInArrow(audit, schema)
    return chunks.where("is_whole").mapInArrow(audit, schema).union(multi_chunk_digests)


def _chunk_conversations(turns: DataFrame, piece_turns: int) -> DataFrame:
    """Bucket conversations by turn range, splitting buckets oversized by duplicate turn numbers."""
    bucket = F.struct("conv_id", F.expr(f"turn DIV {piece_turns} AS turns")).alias(
        "stretch"
    )
    rows = turns.select(
        bucket, "turn", F.expr("coalesce(role, '') AS role"), text_or_empty()
    )

    conversation_window = Window.partitionBy("stretch.conv_id")
    cumulative_window = conversation_window.orderBy(F.asc_nulls_last("stretch.turns"))
    bucket_offsets = (
        rows.groupBy("stretch")
        .count()
        .select(
            "stretch",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("start"),
            F.sum("count").over(conversation_window).alias("n_turns"),
        )
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy("stretch").orderBy("turn", "role", "text")
        )
        - 1
    )
    return (
        rows.withColumn("place", row_index)
        .groupBy("stretch", F.expr(f"place - place % {piece_turns} AS first"))
        .agg(F.expr("sort_array(collect_list(struct(place, role, text))) AS messages"))
        .join(bucket_offsets, "stretch")
        .selectExpr(
            "stretch.conv_id", "start + first AS first_position", "n_turns", "messages"
        )
    )


def _digest(
    chunks: Iterable[dict], read_turns: Callable[[str], Iterable[tuple[str, str]]]
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for chunk in chunks:
        formatted_chars += len(chunk["text"])
        for role, text in read_turns(chunk["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in chunk["loss_spans"]:
            loss_text = unescape(chunk["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
