from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from docvec.llm import chat
from docvec.llm.chat import Message, TaggedTemplate, format_chats, render_with_spans
from docvec.llm.chat_audit import formatted_digests
from tests.llm.corpus import with_conflicting_columns
from tests.support import index_by, collect_rows

# All conversations in this module are synthetic test data.
SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_STRINGS = [
    "</turn>\n",
    '<turn role="assistant">',
    "&lt;",
    "&amp",
    "&#0;",
    *"\"'\\a😀",
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(CONTROL_STRINGS) | st.text(max_size=3), max_size=5
).map("".join)
CONVERSATION = [
    Message("user", "why?"),
    Message("assistant", "[hmm]because"),
    Message("user", "a"),
    Message("assistant", "[well]b"),
]


def extract_span_texts(output, spans):
    return [output[span.text_start : span.text_end] for span in spans]


@settings(deadline=None, database=None)
@given(st.lists(st.builds(Message, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=5))
def test_adversarial_text_cannot_inject_turns_or_shift_spans(messages):
    template = TaggedTemplate()
    output, spans, rewritten = render_with_spans(template, messages)
    assert template.parse(output) == messages and not rewritten
    assert [*map(template.unescape, extract_span_texts(output, spans))] == [
        text for _, text in messages
    ]
    assert [output[span.start : span.end] for span in spans] == [
        template([m]) for m in messages
    ]


def test_spans_support_custom_template_with_preamble_and_numbered_turns():
    def template(messages):
        return "START" + "".join(
            f"\n{n}a{m.role}:{m.text}b" for n, m in enumerate(messages)
        )

    output, spans, rewritten = render_with_spans(template, CONVERSATION)
    assert (
        extract_span_texts(output, spans) == [text for _, text in CONVERSATION]
        and not rewritten
    )


def test_detects_template_that_drops_earlier_reasoning():
    def template(messages):
        history = [
            Message(role, text.rpartition("]")[2]) for role, text in messages[:-1]
        ]
        return "".join(f"{role}: {text}\n" for role, text in [*history, *messages[-1:]])

    output, spans, rewritten = render_with_spans(template, CONVERSATION)
    assert rewritten and extract_span_texts(output, spans) == ["why?", "a", "[well]b"]


def test_trailing_end_marker_flags_rewrite_and_preserves_spans():
    output, spans, rewritten = render_with_spans(
        lambda ms: TaggedTemplate()(ms) + "<end>", CONVERSATION
    )
    assert rewritten and extract_span_texts(output, spans) == [
        text for _, text in CONVERSATION
    ]


def test_turns_and_loss_mask_round_trip(spark):
    conversations = {
        1: [
            (n, ["user", "assistant"][n % 2], f"{n} {CONTROL_STRINGS[n % 10]}")
            for n in range(-9, 200)
        ],
        2: [
            (0, None, "x"),
            (1, "assistant", None),
            (2, "assistant", "y" * 10**6),
            (None, "a", ""),
        ],
        3: [*[(5, "assistant", "again")] * 20, (5, "user", "tie")],
        None: [(0, "user", "no id")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    template = TaggedTemplate()
    turns_df = with_conflicting_columns(spark.createDataFrame(rows[::-1], SCHEMA))
    examples = format_chats(turns_df, template, max_turns=8)
    assert max(len(example["spans"]) for example in collect_rows(examples)) == 8
    digests = index_by(
        "conv_id", collect_rows(formatted_digests(turns_df, template, max_turns=8))
    )
    assert digests.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        messages = [Message(role or "", text or "") for _, role, text in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        assert digests[conv_id] == {
            "conv_id": conv_id,
            "n_turns": len(turns),
            "turns_sha256": sha256(transcript.encode()).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256(loss_text.encode()).hexdigest(),
            "formatted_chars": len(template(messages)),
            "rewrites_history": False,
        }


def test_turn_number_gaps_do_not_split_conversations(spark):
    turn_numbers = {
        1: [6, 7, 8, 9],
        2: [-(2**63), 0, 2**63 - 1, None],
        3: range(5, 24_000, 1000),
    }
    rows = [
        (conv_id, n, "user", "hi")
        for conv_id, turns in turn_numbers.items()
        for n in turns
    ]
    examples = format_chats(
        spark.createDataFrame(rows, SCHEMA), TaggedTemplate(), max_turns=8
    )
    actual = sorted(
        (row["conv_id"], row["part"], len(row["spans"]))
        for row in collect_rows(examples)
    )
    assert actual == [(1, 0, 4), (2, 0, 4), (3, 0, 8), (3, 1, 8), (3, 2, 8)]


def test_empty_input_returns_no_examples(spark):
    for transform in (format_chats, formatted_digests):
        assert (
            transform(spark.createDataFrame([], SCHEMA), TaggedTemplate()).count() == 0
        )


def test_long_conversations_are_emitted_in_small_batches():
    # Synthetic chat turns.
    turn = {"part": 0, "turn": 0, "role": "user", "text": "x" * 1_500_000}
    turns = pa.RecordBatch.from_pylist(
        [turn | {"conv_id": conv_id} for conv_id in range(10)]
    )
    batches = list(
        chat._render_batches([turns], TaggedTemplate(), {"assistant"}, chat.MAX_TURNS)
    )
    assert [len(batch) for batch in batches] == [3, 3, 3, 1]
    assert pa.Table.from_batches(batches)["conv_id"].to_pylist() == list(range(10))
