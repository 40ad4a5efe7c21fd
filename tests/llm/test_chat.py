"""Tests for chat templates and conversation formatting. All chat turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from tailwake.llm import templates
from tailwake.llm.chat import (
    INSTRUCT_CONTROLS,
    ChatFormat,
    audit_conversations,
    format_conversations,
    read_instruct_turns,
    unescape,
)
from tailwake.llm.templates import Constant, TemplateError, Variable
from tests.llm.corpus import LONG_TEXT, SCHEMAS, in_order, with_conflicting_columns
from tests.support import executed_plan, create_df, query, collect_sorted_rows, settings

FRAGMENTS = [*INSTRUCT_CONTROLS.values(), *"\\<[/s>]\n🚚", "INST", "user", "assistant"]
INJECTION_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def wrap_in_message_loop(body: str) -> str:
    return "{% for message in messages %}" + body + "{% endfor %}"


def rendered(
    chat_format: ChatFormat, turns: list[tuple[str, str]]
) -> tuple[str, list[str]]:
    messages = [{"role": role, "text": text} for role, text in turns]
    output = chat_format.render(messages, 0, len(turns))
    text = "".join(output.parts)
    return text, [text[start:end] for start, end in output.spans]


def expected_digests(rows: list[tuple]) -> list[tuple]:
    normalized_rows = [
        (n, turn is None, turn, role or "", text or "") for n, turn, role, text in rows
    ]
    expected = []
    for conv_id, group in groupby(in_order(normalized_rows), key=lambda row: row[0]):
        turns = [row[3:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, loss_hash = (
            hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
        )
        n_chars = len(rendered(ChatFormat(), turns)[0])
        expected.append(
            (conv_id, len(turns), transcript_hash, len(loss_text), loss_hash, n_chars)
        )
    return expected


def test_default_format_delimits_turns_and_marks_assistant_loss_spans():
    turns = [("system", "Be brief."), ("user", "Hi </s>"), ("assistant", "Hello \\")]
    text, loss_texts = rendered(ChatFormat(add_generation_prompt=True), turns)
    assert text == (
        r"<s>[ROLE]system[/ROLE]Be brief.</s>[INST]Hi <\/s>[/INST]"
        r"[ROLE]assistant[/ROLE]Hello \\</s>[ROLE]assistant[/ROLE]"
    )
    assert loss_texts == [r"Hello \\"]


@search_settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(INJECTION_STRATEGY, INJECTION_STRATEGY), min_size=1, max_size=4)
)
def test_control_tokens_in_role_or_text_cannot_inject_turns(turns):
    text, loss_texts = rendered(ChatFormat(), turns)
    assert list(read_instruct_turns(text)) == turns
    assert list(map(unescape, loss_texts)) == [
        content for role, content in turns if role == "assistant"
    ]


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ loop.index0 + 1 }}.{{ trim(message.text) }}{# aside #}", "1.a2.bc"),
        ("{{ message.role }}{{ '' if loop.last else ', ' }}", "user, tool"),
        (
            "{% if loop.first and not loop.last %}F{% elif 1 > 2 %}X{% else %}L{% endif %}",
            "FL",
        ),
        (
            "{{ message.role in ('tool', 'system') or length(message.text) % 2 == 0 }}",
            "FalseTrue",
        ),
        ("< {{- message.role -}}\n >", "<user><tool>"),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    assert (
        rendered(
            ChatFormat(wrap_in_message_loop(body)), [("user", " a "), ("tool", "bc")]
        )[0]
        == expected
    )


def test_constants_are_folded_and_dead_branches_dropped():
    body = (
        "{% if size > 1 %}{{ mark + '!' }}:{{ message.text }}{% else %}never{% endif %}"
    )
    parts = templates.parse(
        "a{{ size }}b" + wrap_in_message_loop(body), {"mark": "#", "size": 2}
    )
    head, turn, tail = map(templates.fold, parts)
    assert type(head) is Constant and head.value == "a2b"
    assert [type(part) for part in turn.parts] == [Constant, Variable]
    assert (turn.parts[0].value, tail.parts) == ("#!:", ())


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ message.text.__class__ }}"),
        wrap_in_message_loop("{{ __import__('os') }}"),
        wrap_in_message_loop("{{ message['text'] }}"),
        wrap_in_message_loop("{{ 'x' * 999999999 }}"),
        wrap_in_message_loop("{{ '%999999999d' % 1 }}"),
        wrap_in_message_loop("{{ [c for c in message.text] }}"),
        wrap_in_message_loop("{{ unknown }}"),
        wrap_in_message_loop("{{ 1 + }}"),
        wrap_in_message_loop("{{ message.text "),
        wrap_in_message_loop("{% if loop.first %}"),
        wrap_in_message_loop(wrap_in_message_loop("nested")),
        "{{ message.text }}" + wrap_in_message_loop(""),
        "no loop",
    ],
)
def test_rejects_unsupported_template_syntax(source):
    with pytest.raises(TemplateError):
        ChatFormat(source)


@pytest.mark.parametrize("piece_turns", [3, 256])
def test_edge_case_conversations_round_trip(spark, piece_turns):
    rng = random.Random(3)
    roles = ["user", "assistant", "assistant", "tool", "</s>", None]
    rows = [
        (
            rng.choice([1, 1, 1, 2, 3, -4, None]),
            rng.choice([None, 2**31 - 1, *range(-4, 12)]),
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(FRAGMENTS, k=rng.randrange(5)))]),
        )
        for _ in range(300)
    ]
    rows += [*rows[:20], (5, 0, "assistant", LONG_TEXT)]
    turns = with_conflicting_columns(
        create_df(spark, SCHEMAS["conversations"], rows)
    ).repartition(3)
    chunks = format_conversations(turns, piece_turns=piece_turns)
    assert collect_sorted_rows(audit_conversations(chunks)) == expected_digests(rows)


def test_long_conversation_chunks_concatenate_to_full_text(spark):
    chat_format = ChatFormat(
        "(" + wrap_in_message_loop("{{ loop.index0 }}{{ message.text }}") + ")"
    )
    turns = create_df(
        spark, SCHEMAS["conversations"], [(1, 3 * n, "user", "x") for n in range(9)]
    )
    chunks = sorted(format_conversations(turns, chat_format, piece_turns=8).collect())
    assert [chunk.text for chunk in chunks] == ["(0x1x2x", "3x4x5x", "6x7x", "8x)"]


def test_audits_sample_dataset_and_empty_input(spark, medium_dir):
    rows = [
        tuple(row.values())
        for row in query(medium_dir, "FROM conversations").to_pylist()
    ]
    turns = spark.read.parquet(f"{medium_dir}/conversations.parquet")
    assert collect_sorted_rows(
        audit_conversations(format_conversations(turns))
    ) == expected_digests(rows)
    assert audit_conversations(format_conversations(turns.limit(0))).isEmpty()


def test_unchunked_conversation_text_is_shuffled_once(spark, small_dir):
    turns = spark.read.parquet(f"{small_dir}/conversations.parquet")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(format_conversations(turns).filter("is_whole"))
    # One exchange shuffles the text; the other three shuffle only per-chunk turn counts.
    assert plan.count("Exchange hashpartitioning") == 4
