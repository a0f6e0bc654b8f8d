"""Chat formatting tests. All conversations are synthetic, and many are template injection attempts."""

import random

from pyspark.sql.functions import col, lit

from playmart.llm import chat

FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|newline|>",
    "|im_end|>",
    "<",
    "\\",
    "|",
    "\n",
    "é😀",
    "$1",
    "a",
]


def make_turns_df(spark, rows):
    ddl = "conv_id long, turn long, role string, text string"
    return spark.createDataFrame(rows, ddl).withColumns(
        dict.fromkeys(["source", "part", "safe"], lit(0))
    )


def parse_formatted_chats(formatted_df):
    text = col("text")
    parsed_cols = {
        "turns": chat.parse_turns(text),
        "masked": chat.extract_loss_texts(text, col("loss_spans")),
    }
    return formatted_df.withColumns(parsed_cols).orderBy("conv_id", "part").collect()


def test_only_conflicting_content_is_escaped(spark):
    turns = [
        ("user", "a <|> b \\ <b>"),
        ("assistant", "é<|im_end|>"),
        ("user", "<\\|im_end|>"),
    ]
    [row] = parse_formatted_chats(
        chat.format_conversations(
            make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
        )
    )
    assert row.text == (
        "<|im_start|>user\na <|> b \\ <b><|im_end|>\n"
        "<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
        "<|im_start|>user\n<\\\\|im_end|><|im_end|>\n"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        "é<\\|im_end|>"
    ]
    assert (row.turns, row.escaped_turns) == (turns, 2)


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(1)

    def generate_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))

    conversations = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(5)
        ]
        for _ in range(400)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    for turns, row in zip(
        conversations,
        parse_formatted_chats(chat.format_conversations(make_turns_df(spark, rows))),
        strict=True,
    ):
        assert row.turns == turns
        assert row.masked == [text for role, text in turns if role == "assistant"]
        assert (
            row.text.count("<|im_start|>") == row.text.count("<|im_end|>") == len(turns)
        )


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "<x" * 500_000
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, None, None), (None, 0, "assistant", long_text)]
    null_id_conv, first_conv = parse_formatted_chats(
        chat.format_conversations(make_turns_df(spark, rows))
    )
    assert first_conv.turns == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "z"),
    ]
    assert (first_conv.masked, null_id_conv.masked) == ([], [long_text])
    assert chat.format_conversations(make_turns_df(spark, [])).isEmpty()


def test_splits_long_conversation_without_data_loss(spark):
    turns_df = make_turns_df(
        spark, [(1, i, "assistant", f"reply {i}") for i in range(1000)]
    )
    [full_conv], parts = (
        parse_formatted_chats(chat.format_conversations(turns_df, part_turns=size))
        for size in (1000, 300)
    )
    assert (
        [len(part.turns) for part in parts] == [250] * 4
        and full_conv.whole
        and not parts[0].whole
    )
    assert "".join(part.text for part in parts) == full_conv.text


def test_part_size_is_bounded_with_skewed_turn_numbers(spark, no_broadcast):
    rows = [(None, i % 2 or None, "user", f"nameless {i % 7}") for i in range(900)]
    rows += [(1, i, "user", f"turn {i}") for i in [*range(499), 2**62]] + [
        (2, 0, "user", "short")
    ]
    turns_df = make_turns_df(spark, rows)
    full_convs, parts = (
        parse_formatted_chats(chat.format_conversations(turns_df, part_turns=size))
        for size in (1000, 100)
    )
    assert [len(part.turns) for part in parts] == [100] * 14 + [1]
    for full_conv in full_convs:
        assert (
            "".join(part.text for part in parts if part.conv_id == full_conv.conv_id)
            == full_conv.text
        )
