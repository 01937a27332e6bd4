import hashlib

from pyspark.sql import functions as F

from tablewise.llm.chats import PARTS, chat_digests, format_chats, read_turns, text_parts

# All chat turns below are made up for these tests.


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_texts_come_back_whole_whatever_they_hold(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|a<\\\\|b<||<", None, "", "é日\U0001f600\n", "\\", "<|newline|>", "long <| text " * 50_000]
    rows = [(c, t, ["user", "assistant", None, "sys\ntem", "<|im_end|>"][(c + t) % 5], texts[(c * 3 + t) % len(texts)], 1) for c in range(10) for t in range(6)]
    rows += [rows[7], (3, None, "assistant", "first", 2), (None, 0, "assistant", "no conversation", 3)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments int")
    made = {r["conv_id"]: r for r in chat_digests(format_chats(turns.withColumn("parts", text_parts(F.col("text"))))).collect()}
    assert set(made) == {r[0] for r in rows}
    for conv_id, row in made.items():
        chat = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        trained = "".join(r[3] or "" for r in chat if r[2] == "assistant")
        assert row["n_turns"] == len(chat)
        assert row["turns_sha256"] == digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in chat))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(trained), digest(trained))


def test_parts_become_placeholders_in_order(spark):
    parts = [
        ("text", "look <|image|>", None, None, None, None, None),
        ("image", None, "a.png", 57, 28, None, None),
        None,
        ("audio", None, "b.wav", None, None, 1.5, None),
        ("document", None, "c.pdf", None, None, None, 3),
        ("film", None, "d.mp4", None, None, None, None),
        ("image", None, "e.png", None, None, None, None),
        ("text", "end", None, None, None, None, None),
    ]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None), (1, 2, "user", [])], f"conv_id long, turn long, role string, parts {PARTS}")
    row = format_chats(turns).withColumn("turns", read_turns(F.array_join("segments.text", ""))).first()
    lines = ["look <|image|>", "<|image|>", "<|audio|>", "<|document|>", "<|attachment|>", "<|image|>", "end"]
    assert [tuple(t) for t in row["turns"]] == [("assistant", "\n".join(lines)), ("user", ""), ("user", "")]
    assert [tuple(a) for a in row["attachments"]] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 768), ("film", "d.mp4", 0), ("image", "e.png", 0),
    ]
    assert row["attachment_tokens"] == 809
    assert [s["text"] for s in row["segments"] if s["trained"]] == ["look <\\|image|>", "end"]


def test_no_turns_give_no_chats(spark):
    assert format_chats(spark.createDataFrame([], f"conv_id long, turn long, role string, parts {PARTS}")).count() == 0
