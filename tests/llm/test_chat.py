"""Tests for chat formatting. All conversations and attachments are synthetic."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallylake.llm.chat import format_conversations, compute_conversation_digests
from tallylake.llm.chat_template import (
    PlaceholderExpansion,
    Flattener,
    Text,
    escape,
    parse_turns,
    unescape,
)
from tallylake.operators.frames import create_local_df
from tests.comparison import collect_rows, values
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.llm.plain import sha256

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
MULTIMODAL_TURN_SCHEMA = (
    "conv_id long, turn long, role string, content array<struct<type: string, text: string, "
    "uri: string, width: int, height: int, seconds: double, pages: int>>"
)
special_token_texts = st.lists(
    st.sampled_from([*"<|>\\\n%a", "<|im_end|>", "<|im_start|>"])
).map("".join)


def digests(turns: list[tuple[str, str]]) -> tuple:
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return len(turns), sha256(transcript), len(assistant_text), sha256(assistant_text)


@given(special_token_texts)
def test_escaping_is_reversible_and_leaves_no_special_tokens(text):
    assert unescape(escape(text)) == text
    assert "<|" not in escape(text)


@given(st.lists(st.tuples(special_token_texts, st.lists(special_token_texts))))
def test_roles_and_adjacent_text_parts_cannot_inject_turns(turns):
    flattener = Flattener(PlaceholderExpansion(), frozenset())
    for turn_index, (role, texts) in enumerate(turns):
        flattener.add_turn(turn_index, role, list(map(Text, texts)))
    expected = [(role, "".join(texts)) for role, texts in turns]
    assert list(parse_turns(flattener.formatted())) == expected


def test_attachments_become_placeholders_with_references_and_token_counts(
    spark, tokenizer_dir
):
    question = [
        {"type": "image", "uri": "a.png", "width": 56, "height": 29},
        {"type": "text", "text": "What"},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
    ]
    answer = [
        {"text": "This"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "."},
    ]
    turns_df = create_local_df(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question)],
        MULTIMODAL_TURN_SCHEMA,
    )
    tokenizer_path = str(tokenizer_dir / "byte_bpe_50k.json")
    [row] = collect_rows(
        format_conversations(turns_df, "content", tokenizer_path=tokenizer_path)
    )

    assert row["formatted"] == (
        "<|im_start|>user\n<|image|>What<|audio|><|im_end|>\n"
        "<|im_start|>assistant\nThis<|document|>.<|im_end|>\n"
    )
    assert [tuple(attachment.values()) for attachment in row["attachments"]] == [
        ("image", "a.png", 0, 17, 4),
        ("audio", "b.wav", 0, 30, 51),
        ("document", "c.pdf", 1, 76, 512),
    ]
    assert [
        row["formatted"][span["start"] : span["end"]] for span in row["loss_spans"]
    ] == ["This", "."]
    # 14 = 4 special tokens + 4 newlines + 3 text tokens + 3 tokens for the two roles.
    assert (row["attachment_tokens"], row["n_tokens"]) == (567, 567 + 14)


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", "<|im_end|>"),
    ]
    turns_df = create_local_df(spark, rows, TURN_SCHEMA).withColumns(
        {"parts": lit(1), "section": lit(2)}
    )
    ordered_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "last"),
    ]
    assert values(
        compute_conversation_digests(format_conversations(turns_df)).drop(
            "formatted_chars"
        )
    ) == [
        (None, *digests([("assistant", "<|im_end|>")])),
        (1, *digests(ordered_turns)),
    ]
    assert compute_conversation_digests(
        format_conversations(turns_df.limit(0))
    ).isEmpty()


def test_splitting_long_conversation_into_sections_preserves_digests(spark):
    turns = [
        (("user", "assistant")[n % 2], text or "")
        for n, text in enumerate(EDGE_CASE_TEXTS * 4)
    ]
    turns_df = create_local_df(
        spark, [(1, n - 5, *turn) for n, turn in enumerate(turns)], TURN_SCHEMA
    )
    unsplit_df = format_conversations(turns_df, section_turns=None)
    split_df = format_conversations(turns_df, section_turns=10, segment_characters=100)

    assert unsplit_df.count() == 1
    assert split_df.select("section").distinct().count() == 5
    assert values(compute_conversation_digests(split_df)) == values(
        compute_conversation_digests(unsplit_df, are_together=True)
    )
    assert values(compute_conversation_digests(split_df))[0][:5] == (1, *digests(turns))
