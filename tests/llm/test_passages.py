import random

import pytest

from tablewise.llm.passages import drop_repeated_passages, remove_repeated_passages


def without_repeats(docs, least):
    """Reference: mark every run of lines with ``least`` words that occurred before, then delete it."""
    seen, out = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda d: (d[0] is not None, d[0] or 0)):
        if text is None:
            out[doc_id] = None
            continue
        lines = text.split("\n")
        worded = [i for i, line in enumerate(lines) if line.split()]
        gone = set()
        for a in range(len(worded)):
            words = 0
            for b in range(a, len(worded)):
                words += len(lines[worded[b]].split())
                if words >= least:
                    run = tuple(lines[i] for i in worded[a : b + 1])
                    if run in seen:
                        gone.update(range(worded[a], worded[b] + 1))
                    seen.add(run)
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


@pytest.mark.parametrize("least", [3, 6])
def test_deletes_exactly_the_runs_that_came_before(spark, least):
    pick = random.Random(least)
    lines = ["a b", "c", "d e f g", "", "  ", "h i j", "k k", "é ü"]
    docs = [(i, "\n".join(pick.choice(lines) for _ in range(pick.randint(0, 9)))) for i in range(150)]
    docs += [(None, "a b\nc\nh i j"), (150, None), (151, ""), (3, docs[3][1])]
    made = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), least).collect()
    expected = without_repeats(docs, least)
    assert len(made) == len(docs)
    assert {r["doc_id"]: r["text"] for r in made} == expected


def test_copies_go_to_their_last_line(spark):
    text = "\n".join(" ".join(f"{name}{i}" for i in range(n)) for name, n in [("a", 60), ("b", 10), ("c", 2)])
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"new\n{text}\nother")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()} == {1: text, 2: "", 3: "new\nother"}


def test_keeps_other_columns_and_clean_texts(spark):
    rows = [(1, "one two three\nfour", "x", 7), (2, "five six\n\nseven ", None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string, line int")
    made = remove_repeated_passages(docs, 3)
    assert made.columns == ["doc_id", "text", "hash", "line", "n_removed_lines"]
    assert sorted(tuple(r)[:4] for r in made.collect()) == rows


def test_clashing_and_dotted_names_stay(spark):
    rows = [(1, "a b c", 77, "x"), (2, "a b c", 78, "y"), (3, "d e f", 79, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed_lines int, `a.b` string")
    assert sorted(tuple(r) for r in drop_repeated_passages(docs, 3).collect()) == [rows[0], rows[2]]


def test_very_long_texts(spark):
    long = "\n".join(f"line {i} of a very long text" for i in range(30_000))
    docs = spark.createDataFrame([(1, long), (2, f"new\n{long}")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()} == {1: long, 2: "new"}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
