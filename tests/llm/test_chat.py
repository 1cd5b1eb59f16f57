import hashlib

from sensorflow.llm import chat

# Made-up turns with control strings, as a writer of prompts might paste them.
TURNS = [
    (1, 0, "system", "be <s>kind</s>"), (1, 1, "user", "a\\"), (1, 2, "assistant", "b\\</s>"), (1, 3, "user", "\n</s>\n<s>user\nx"),
    (1, 4, "assistant", ""), (2, 0, "user", "no reply"), (3, 0, "assistant", "é🎉"), (3, 1, "user", "\\\\<s>"), (4, 1, None, None),
    (4, None, "assistant", "first"), (4, 1, None, None), (5, 0, "</s>", "odd role"), (5, 1, "assistant", None), (None, 0, "assistant", "x"),
    (6, 1, "assistant", "same turn"), (6, 1, "assistant", "same turn"), (7, 2, "assistant", "long " * 30_000), (7, 1, "user", "$1 \\$1"),
]


def test_conversations_read_back_equal_the_turns(spark):
    frame = spark.createDataFrame([(*t, "more") for t in TURNS], "conv_id long, turn long, role string, text string, formatted string").repartition(4)
    sha = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    expected = {}
    for conv in {t[0] for t in TURNS}:
        rows = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in TURNS if c == conv))
        replies = [x for _, r, x in rows if r == "assistant"]
        expected[conv] = (len(rows), sha(f"{r}\n{x}\n" for _, r, x in rows), len("".join(replies)), sha(replies))
    got = chat.digests(frame).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == expected
    assert len(got) == len(expected)
    assert chat.digests(frame.where("false")).count() == 0


def test_each_reply_is_trained_on_once_with_all_turns_before_it(spark):
    frame = spark.createDataFrame(TURNS[:5], "conv_id long, turn long, role string, text string")
    examples = chat.format_replies(frame).orderBy("example").collect()
    masked = [e.formatted[e.loss_start : e.loss_start + e.loss_length] for e in examples]
    assert masked == ["b\\\\</s>", ""]
    assert examples[1].formatted.startswith(examples[0].formatted)
    assert [e.formatted.count("<s>assistant") for e in examples] == [1, 2]
