"""Texts that repeat themselves: how much of a text lies in repeated passages, and the longest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewise.llm.columns import describe_texts
from tablewise.llm.suffixes import common_prefix, sort_suffixes
from tablewise.llm.words import NOT_SPACE, TextSlice, byte_set, find_words, hash_words, text_slices
from tablewise.sources.tables import read_table

#: Words that a passage must have to count as repeated.
PASSAGE_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Words of the longest passage that a kept text may have twice.
MAX_PASSAGE_WORDS = 100

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CHARACTER_BEGINS = ~byte_set((0x80, 0xBF))
_NOT_NEWLINE = ~byte_set((0x0A, 0x0A))


def _row_sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated_passages(words: np.ndarray, first: np.ndarray, least: int = PASSAGE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the words inside passages of ``least`` words or more that it has twice, and the longest's words.

    ``first`` has the index of each text's first word, and the number of words at its end. Every
    longest-common-prefix interval of the suffix array is a maximal repeated passage; the words
    covered are the union of all their occurrences, which may overlap.
    """
    texts = len(first) - 1
    text_of = np.repeat(np.arange(texts), np.diff(first))
    ends = first[text_of + 1]
    _, rank = np.unique(words, return_inverse=True)
    suffixes = sort_suffixes(text_of * np.int64(len(words) + 1) + rank, ends)
    a, b = suffixes.order[:-1], suffixes.order[1:]
    near = text_of[a] == text_of[b]
    if len(suffixes.levels) > 2:
        near &= suffixes.levels[2][a] == suffixes.levels[2][b]  # at least four words alike
    a, b = a[near], b[near]
    shared = common_prefix(suffixes, a, b, ends)
    held = shared >= least
    a, b, shared = a[held], b[held], shared[held]
    longest = np.zeros(texts, np.int64)
    np.maximum.at(longest, text_of[a], shared)
    edges = np.zeros(len(words) + 1, np.int64)
    for at in (a, b):
        np.add.at(edges, at, 1)
        np.add.at(edges, at + shared, -1)
    return _row_sums(np.cumsum(edges[:-1]) > 0, first), longest


def _describe(text: TextSlice, least: int) -> list[np.ndarray]:
    starts, _, first = find_words(text, NOT_SPACE)
    words = hash_words(text, starts, NOT_SPACE, lower=False)
    visible = NOT_SPACE[text.data]
    repeated, longest = repeated_passages(words, first, least)
    lines, line_ends, first_line = find_words(text, _NOT_NEWLINE)
    sums = np.concatenate([[0], np.cumsum(visible, dtype=np.int64)])
    held = sums[line_ends] > sums[lines]
    row = np.repeat(np.arange(text.rows), np.diff(first_line))[held]
    line_keys = hash_words(text, lines, _NOT_NEWLINE, lower=False)[held]
    by = np.lexsort((line_keys, row))
    again = (row[by][1:] == row[by][:-1]) & (line_keys[by][1:] == line_keys[by][:-1])
    return [
        np.diff(first),
        _row_sums(visible & _CHARACTER_BEGINS[text.data], text.offsets),
        _row_sums(_SYMBOLS[text.data], text.offsets),
        np.bincount(row[by][1:][again], minlength=text.rows),
        repeated,
        longest,
    ]


def judge_repetition(
    docs: DataFrame, max_repeated_percent: int = MAX_REPEATED_PERCENT, max_passage_words: int = MAX_PASSAGE_WORDS
) -> DataFrame:
    """Counts that tell written text from filler, and a verdict on every document.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines equal to
    an earlier one of the text), n_repeat_words (words in passages of eight or more that the text has
    twice), base_failed (under 20 words, or too many repeated), longest_repeat (words) and kept. A text
    that has one passage of more than ``max_passage_words`` twice is not kept either. Null and empty
    texts count as no words and fail; repeated rows are judged each; an empty table gives no rows.
    """

    def describe(batch: pa.RecordBatch) -> dict:
        made = [_describe(text, PASSAGE_WORDS) for text in text_slices(batch.column("text"))]
        n, chars, symbols, lines, repeated, longest = (
            (np.concatenate(x) for x in zip(*made, strict=True)) if made else [np.zeros(0, np.int64)] * 6
        )
        failed = (n < MIN_WORDS) | (100 * repeated > max_repeated_percent * n)
        return {
            "n_words": n,
            "word_chars": chars,
            "n_symbols": symbols,
            "n_dup_lines": lines,
            "n_repeat_words": repeated,
            "base_failed": failed,
            "kept": ~failed & (longest <= max_passage_words),
            "longest_repeat": longest,
        }

    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, longest_repeat long"
    )
    return describe_texts(docs, fields, describe)


def document_repetition_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    return judge_repetition(read_table(spark, sf_dir, "documents"))
