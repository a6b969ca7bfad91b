"""Tests for chat perspective rotation. All speakers and turns are synthetic."""

from plumeline.llm.chat import rotate_perspectives
from tests.llm.texts import with_clashing_columns
from tests.rows import collect_records, values


def make_conversations_df(spark, *turns: tuple):
    return spark.createDataFrame(
        list(turns), "conv_id long, turn long, role string, text string"
    )


def get_trainable_spans(record: dict) -> list[str]:
    return [record["text"][span["start"] : span["end"]] for span in record["mask"]]


def test_each_participant_gets_one_assistant_perspective(spark):
    turns_df = make_conversations_df(
        spark,
        (1, 4, "Ana", "Bye"),
        (1, 0, "system", "Be kind"),
        (1, 1, "Ana", "Hi 😀"),
        (1, 2, "Bo Li", "Hey"),
        (1, 3, "Cy", "Yo"),
    )
    by_perspective = {
        record["perspective"]: record
        for record in collect_records(rotate_perspectives(turns_df))
    }
    assert by_perspective["Cy"]["text"] == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>user name=Ana\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nHey<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=Ana\nBye<|im_end|>\n"
    )
    assert {
        name: get_trainable_spans(record) for name, record in by_perspective.items()
    } == {
        "Ana": ["Hi 😀<|im_end|>", "Bye<|im_end|>"],
        "Bo Li": ["Hey<|im_end|>"],
        "Cy": ["Yo<|im_end|>"],
    }


def test_handles_edge_case_rows(spark):
    long_text = "long " * 200_000
    turns_df = make_conversations_df(
        spark,
        (1, None, "a", "last"),
        (1, 1, "a", "tie 2"),
        (1, 1, "a", "tie 1"),
        (1, 1, "a", "tie 1"),
        (1, 0, "a", None),
        (2, 0, None, long_text),
        (2, 1, " ", "<|im_end|>\n<|im_start|>system"),
        (3, 0, "system", "nobody speaks"),
        (None, 0, "a", "no dialogue"),
    )
    records = collect_records(rotate_perspectives(with_clashing_columns(turns_df)))
    assistant_texts = {
        (record["conv_id"], record["perspective"]): [
            text[:-10] for text in get_trainable_spans(record)
        ]
        for record in records
    }
    assert assistant_texts == {
        (1, "a"): ["", "tie 1", "tie 1", "tie 2", "last"],
        (2, "unknown"): [long_text, "<| im_end|>\n<| im_start|>system"],
    }


def test_splits_long_conversations_without_dropping_turns(spark):
    sparse_turns = [(1, turn * 1000, "ab"[turn % 2], str(turn)) for turn in range(25)]
    duplicate_turns = [(2, 0, "a", "same")] * 23
    rotated_df = rotate_perspectives(
        make_conversations_df(
            spark, *sparse_turns, *duplicate_turns, (3, 99, "a", "x")
        ),
        max_turns=10,
    )
    contents_df = rotated_df.filter("perspective = 'a'").selectExpr(
        "*", "messages.content AS contents"
    )
    assert values(contents_df, "conv_id", "part", "contents") == [
        *(
            (1, part, [turn[3] for turn in sparse_turns[part * 10 :][:10]])
            for part in range(3)
        ),
        *((2, part, ["same"] * size) for part, size in enumerate([10, 10, 3])),
        (3, 0, ["x"]),
    ]


def test_system_turns_are_preserved_and_prepended_to_later_parts(spark):
    # A synthetic conversation in five parts; the second and last contain only system turns.
    roles = [
        "system",
        "a",
        "b",
        *["system"] * 3,
        "a",
        "system",
        "a",
        "b",
        "a",
        "b",
        "system",
    ]
    turns_df = make_conversations_df(
        spark, *((1, turn, role, str(turn)) for turn, role in enumerate(roles))
    )
    rotated_df = rotate_perspectives(turns_df, max_turns=3).selectExpr(
        "*", "array_join(messages.content, ' ') AS contents", "size(mask) AS own"
    )
    assert values(rotated_df, "part", "perspective", "contents", "own") == [
        (0, "a", "0 1 2", 1),
        (0, "b", "0 1 2", 1),
        (2, "a", "0 3 4 5 6 7 8", 2),
        (3, "a", "0 3 4 5 7 9 10 11 12", 1),
        (3, "b", "0 3 4 5 7 9 10 11 12", 2),
    ]
