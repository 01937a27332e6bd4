"""Token counts that follow edits: only the text around an edit is encoded again.

A document's text is cut into leaves between words, where the tokenizer always begins a new piece, so
the count of the text is the sum over its leaves. Two segment trees per document hold the characters
and the tokens of the leaves. An edit finds its leaves by character, encodes their new text and updates
the sums on the way to the root.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.columns import describe_texts
from tablewise.llm.tokens import encoding, rank_path
from tablewise.sources.tables import read_table

LEAF_CHARS = 256
#: A space between two visible characters: no piece of the tokenizer reaches across its front.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
PHONE = re.compile(r"(?<![\w.])\+?\d[\d() .-]{7,16}\d(?!\w)")


class Edit(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) give way to ``text``."""

    start: int
    end: int
    text: str


def grow(leaves: list[int]) -> list[int]:
    """Segment tree of sums: entry 1 is the root, entry i has children 2i and 2i + 1, leaves come last."""
    n = len(leaves)
    tree = [0] * n + leaves
    for i in range(n - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def set_leaf(tree: list[int], leaf: int, value: int) -> None:
    i = leaf + len(tree) // 2
    change = value - tree[i]
    while i and change:
        tree[i] += change
        i //= 2


def cut_leaves(text: str, leaf_chars: int = LEAF_CHARS) -> list[str]:
    """The text in pieces of ``leaf_chars`` characters or somewhat more, each but the first led by a space."""
    leaves, begin = [], 0
    while m := _BETWEEN_WORDS.search(text, begin + leaf_chars):
        leaves.append(text[begin : m.start()])
        begin = m.start()
    return [*leaves, text[begin:]]


def pad_leaves(leaves: list[int]) -> list[int]:
    """Fill up to a power of two, so that leaves keep their order in the tree."""
    return leaves + [0] * ((1 << (len(leaves) - 1).bit_length()) - len(leaves))


def edit_trees(text: str, chars: list[int], tokens: list[int], edits: list[Edit], count: Callable[[str], int]) -> tuple[str, int]:
    """Apply edits to a text and, in place, to its trees; returns the new text and the characters encoded.

    Edits are in coordinates of the old text. Of edits that overlap, the first stands.
    """
    half = len(chars) // 2
    ends, at = [], 0
    for size in chars[half:]:
        at += size
        ends.append(at)
    pieces, copied, encoded = [], 0, 0
    regions: list[list[int]] = []
    placed: list[list[Edit]] = []
    leaf = 0
    for edit in sorted(edits):
        if edit.start < copied or not edit.start <= edit.end <= len(text):
            continue
        pieces += [text[copied : edit.start], edit.text]
        copied = edit.end
        while leaf < half - 1 and ends[leaf] <= edit.start:
            leaf += 1
        low = leaf
        while low and edit.start <= ends[low - 1] + 1:  # the cut before this leaf may no longer be one
            low -= 1
        high = leaf
        while high < half - 1 and edit.end >= ends[high]:
            high += 1
        if regions and low <= regions[-1][1]:
            regions[-1][0] = min(low, regions[-1][0])
            regions[-1][1] = max(high, regions[-1][1])
            placed[-1].append(edit)
        else:
            regions.append([low, high])
            placed.append([edit])
    pieces.append(text[copied:])
    for (low, high), own in zip(regions, placed, strict=True):
        at = ends[low - 1] if low else 0
        parts = []
        for edit in own:
            parts += [text[at : edit.start], edit.text]
            at = edit.end
        new = "".join([*parts, text[at : ends[high]]])
        encoded += len(new)
        set_leaf(chars, low, len(new))
        set_leaf(tokens, low, count(new))
        for other in range(low + 1, high + 1):
            set_leaf(chars, other, 0)
            set_leaf(tokens, other, 0)
    return "".join(pieces), encoded


def build_token_trees(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, text, char_tree and token_tree of every document; a null text counts as an empty one."""
    path = rank_path(vocabulary)

    def describe(batch: pa.RecordBatch) -> dict:
        encode = encoding(path).encode_ordinary
        chars, tokens = [], []
        for text in batch.column("text"):
            leaves = cut_leaves(text.as_py() or "")
            chars.append(grow(pad_leaves([len(x) for x in leaves])))
            tokens.append(grow(pad_leaves([len(encode(x)) for x in leaves])))
        kind = pa.list_(pa.int32())
        return {"char_tree": pa.array(chars, kind), "token_tree": pa.array(tokens, kind)}

    return describe_texts(docs, "char_tree array<int>, token_tree array<int>", describe, ("doc_id", "text"))


def edit_documents(trees: DataFrame, find_edits: Callable[[str], list[Edit]], vocabulary: str | None = None) -> DataFrame:
    """Apply to every document the edits that ``find_edits`` gives for its text.

    Returns doc_id, text (edited), both trees, n_edits, n_tokens_before, n_tokens and n_encoded (the
    characters that were encoded again). Documents without edits are not encoded at all; repeated rows
    are edited each.
    """
    path = rank_path(vocabulary)

    def describe(batch: pa.RecordBatch) -> dict:
        encode = encoding(path).encode_ordinary
        out: dict[str, list] = {n: [] for n in ("new_text", "chars", "tokens", "n_edits", "n_tokens_before", "n_tokens", "n_encoded")}
        for text, chars, tokens in zip(*(batch.column(c).to_pylist() for c in ("text", "char_tree", "token_tree")), strict=True):
            before, edits, encoded = token_total(tokens), find_edits(text or ""), 0
            if edits:
                text, encoded = edit_trees(text or "", chars, tokens, edits, lambda x: len(encode(x)))
            for name, x in zip(out, (text, chars, tokens, len(edits), before, token_total(tokens), encoded), strict=True):
                out[name].append(x)
        kinds = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), *[pa.int64()] * 4]
        return {n: pa.array(x, kind) for (n, x), kind in zip(out.items(), kinds, strict=True)}

    fields = "new_text string, chars array<int>, tokens array<int>, n_edits long, n_tokens_before long, n_tokens long, n_encoded long"
    made = describe_texts(trees, fields, describe, using=("text", "char_tree", "token_tree"))
    return made.withColumnsRenamed({"new_text": "text", "chars": "char_tree", "tokens": "token_tree"})


def token_total(tree: list[int]) -> int:
    """Tokens of a whole document: the root, or the only leaf."""
    return tree[1] if len(tree) > 1 else 0


def mask_contacts(text: str) -> list[Edit]:
    """Edits that put placeholders for e-mail addresses and phone numbers."""
    found = [Edit(m.start(), m.end(), "<email>") for m in EMAIL.finditer(text)] if "@" in text else []
    found += [Edit(m.start(), m.end(), "<phone>") for m in PHONE.finditer(text)]
    found.sort()
    return [e for i, e in enumerate(found) if not i or e.start >= found[i - 1].end]


def masked_token_counts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document before and after its e-mail addresses and phone numbers are masked."""
    edited = edit_documents(build_token_trees(read_table(spark, sf_dir, "documents")), mask_contacts)
    return edited.select("doc_id", "n_tokens_before", "n_tokens", "n_edits", "n_encoded", F.sha2("text", 256).alias("text_sha256"))
