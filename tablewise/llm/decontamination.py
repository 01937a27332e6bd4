"""Benchmark passages inside training documents, found through suffix arrays of the documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.columns import describe_texts
from tablewise.llm.suffixes import sort_suffixes
from tablewise.llm.words import ALPHANUMERIC, find_words, hash_words, text_slices
from tablewise.session import cut_lineage
from tablewise.sources.tables import read_table

WINDOW_WORDS = 13
#: A document is contaminated if one word in this many, or more, lies in a benchmark passage.
CONTAMINATED_SHARE = 20
#: Text of benchmark items that is broadcast at once; a larger benchmark takes several passes.
BLOCK_BYTES = 32 << 20
#: A document shard holds about this much text, or one longer document.
SHARD_BYTES = 2 << 20


@dataclass
class TestItems:
    """Words of a block of benchmark items, and every suffix to search for."""

    names: list[str | None]
    words: np.ndarray
    item: np.ndarray
    ends: np.ndarray
    #: Words that must match for a suffix to count; more than are left where no window begins.
    need: np.ndarray
    longest: int


def read_items(names: list[str | None], texts: list[str | None], window: int) -> TestItems:
    words, counts = [], []
    for text in text_slices(pa.array(texts, pa.string())):
        starts, _, first = find_words(text, ALPHANUMERIC)
        words.append(hash_words(text, starts, ALPHANUMERIC))
        counts.append(np.diff(first))
    lengths = np.concatenate(counts)
    stops = np.cumsum(lengths)
    item = np.repeat(np.arange(len(lengths)), lengths)
    need = np.minimum(window, lengths)[item]
    left = stops[item] - np.arange(len(item))
    need = np.where(left >= need, need, np.iinfo(np.int64).max)
    return TestItems(names, np.concatenate(words), item, stops[item], need, int(lengths.max(initial=0)))


def item_blocks(items: DataFrame, window: int, block_bytes: int) -> Iterator[TestItems]:
    """The benchmark in blocks of bounded size, so that neither driver nor tasks hold all of a large one."""
    names, texts, size = [], [], 0
    for row in items.select(F.col("item_id").cast("string").alias("name"), "text").toLocalIterator():
        names.append(row["name"])
        texts.append(row["text"])
        size += len(row["text"] or "")
        if size >= block_bytes:
            yield read_items(names, texts, window)
            names, texts, size = [], [], 0
    if names:
        yield read_items(names, texts, window)


def _spread(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All slots of the intervals [lo, hi), and for each the interval it is in."""
    size = hi - lo
    which = np.repeat(np.arange(len(lo)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + lo[which], which


def search(words: np.ndarray, ends: np.ndarray, items: TestItems) -> tuple[np.ndarray, ...]:
    """Every place where a needed run of item words stands in the shard, and how far it matches.

    Returns parallel arrays: position in ``words``, suffix (index into the items' words) and the words
    matched there. All item suffixes are searched together: at each depth, a binary search narrows
    the suffix array interval whose members agree with the item so far.
    """
    none = np.zeros(0, np.int64)
    if not len(words) or not len(items.words):
        return none, none, none
    vocabulary, rank = np.unique(words, return_inverse=True)
    order = sort_suffixes(rank, ends, items.longest).order
    at = np.minimum(np.searchsorted(vocabulary, items.words), len(vocabulary) - 1)
    target = np.where(vocabulary[at] == items.words, at, -1)
    bounds = np.concatenate([[0], np.cumsum(np.bincount(rank, minlength=len(vocabulary)))])
    live = np.flatnonzero((target >= 0) & (items.need < np.iinfo(np.int64).max))
    lo, hi = bounds[target[live]], bounds[target[live] + 1]
    found: list[tuple[np.ndarray, ...]] = []
    depth = 1
    while len(live):
        more = live + depth < items.ends[live]
        wanted = np.where(more, target[np.where(more, live + depth, 0)], -1)

        def narrow(upper: bool, lo=lo, hi=hi, wanted=wanted, depth=depth) -> np.ndarray:
            a, b = lo.copy(), hi.copy()
            while (open_ := a < b).any():
                mid = (a + b) // 2
                place = order[np.where(open_, mid, 0)]
                next_ = place + depth
                inside = next_ < ends[place]
                value = np.where(inside, rank[np.where(inside, next_, 0)], -1)
                right = (value <= wanted) if upper else (value < wanted)
                a = np.where(open_ & right, mid + 1, a)
                b = np.where(open_ & ~right, mid, b)
            return a

        goes_on = wanted >= 0
        below = np.where(goes_on, narrow(False), lo)
        above = np.where(goes_on, narrow(True), lo)
        # Members that agree no further have their longest match here.
        done = depth >= items.need[live]
        for a, b in ((lo, below), (above, hi)):
            slots, which = _spread(a[done], np.maximum(a, b)[done])
            found.append((order[slots], live[done][which], np.full(len(slots), depth)))
        keep = below < above
        live, lo, hi = live[keep], below[keep], above[keep]
        depth += 1
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (none, none, none)


def _match_batch(texts: pa.Array, items: TestItems, window: int) -> dict[str, list]:
    """Per text: its words, the runs of words hit, the items met, and the longest match with its place."""
    out: dict[str, list] = {"n_words": [], "hit_runs": [], "item_ids": [], "longest_match": [], "match_word": []}
    for text in text_slices(texts, SHARD_BYTES):
        starts, _, first = find_words(text, ALPHANUMERIC)
        row = np.repeat(np.arange(text.rows), np.diff(first))
        place, suffix, matched = search(hash_words(text, starts, ALPHANUMERIC), first[row + 1], items)
        edges = np.zeros(len(row) + 1, np.int64)
        np.add.at(edges, place, 1)
        np.add.at(edges, place + matched, -1)
        hit = np.cumsum(edges[:-1]) > 0
        before = np.concatenate([[False], hit[:-1]])
        after = np.concatenate([hit[1:], [False]])
        if len(row):
            filled = first[:-1][first[1:] > first[:-1]]
            before[filled] = False
            after[filled[1:] - 1] = False
        runs: dict[int, list[int]] = {}
        for a, b in zip(np.flatnonzero(hit & ~before).tolist(), np.flatnonzero(hit & ~after).tolist(), strict=True):
            runs.setdefault(int(row[a]), []).extend((a - int(first[row[a]]), b + 1 - int(first[row[a]])))
        met: dict[int, set[str]] = {}
        for r, i in np.unique(np.stack([row[place], items.item[suffix]]), axis=1).T.tolist():
            if items.names[i] is not None:
                met.setdefault(r, set()).add(items.names[i])
        best = np.zeros(text.rows, np.int64)
        np.maximum.at(best, row[place], matched)
        where = np.full(text.rows, np.iinfo(np.int64).max)
        top = matched == best[row[place]]
        np.minimum.at(where, row[place][top], (place - first[row[place]])[top])
        out["n_words"] += np.diff(first).tolist()
        out["hit_runs"] += [runs.get(r, []) for r in range(text.rows)]
        out["item_ids"] += [sorted(met.get(r, ())) for r in range(text.rows)]
        out["longest_match"] += best.tolist()
        out["match_word"] += [int(w) if n else None for w, n in zip(where, best, strict=True)]
    return out


def _merge_runs(a: list[int], b: list[int]) -> list[int]:
    out: list[int] = []
    for start, end in sorted([*zip(a[::2], a[1::2]), *zip(b[::2], b[1::2])]):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    share: int = CONTAMINATED_SHARE,
    block_bytes: int = BLOCK_BYTES,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Where documents repeat ``window`` words or more of a benchmark item, or all of a shorter one.

    Returns the ``keep`` columns, n_words, n_hit (words inside such passages), n_items, items_sha256
    (digest of the sorted item ids), contaminated (one word in ``share`` or more is hit), item_ids,
    hit_runs (word positions: start, end, start, ...), longest_match (words) and match_word (where the
    longest begins). Null and empty texts, and items without words, match nothing; repeated documents
    are judged each; items without an id hit words but are not listed; an empty benchmark hits nothing.
    """
    fields = "n_words long, hit_runs array<long>, item_ids array<string>, longest_match long, match_word long"
    types = {"hit_runs": pa.list_(pa.int64()), "item_ids": pa.list_(pa.string())}
    made = ("n_words", "hit_runs", "item_ids", "longest_match", "match_word")
    names = {c: f"_kept_{i}" for i, c in enumerate(keep)}
    text = names.get("text", "_text")
    found = docs.select(*(F.col(c).alias(n) for c, n in names.items()), *([] if "text" in names else [F.col("text").alias(text)]))
    blocks = item_blocks_shared(items, window, block_bytes)
    block, k = next(blocks), 0
    while block is not None:
        following = next(blocks, None)

        def describe(batch: pa.RecordBatch, block=block, k=k) -> dict:
            new = _match_batch(batch.column(text), block.value, window)
            if k:
                old = {c: batch.column(c).to_pylist() for c in made}
                farther = [a >= b for a, b in zip(old["longest_match"], new["longest_match"], strict=True)]
                new["hit_runs"] = [_merge_runs(a, b) for a, b in zip(old["hit_runs"], new["hit_runs"], strict=True)]
                new["item_ids"] = [sorted({*a, *b}) for a, b in zip(old["item_ids"], new["item_ids"], strict=True)]
                for c in ("match_word", "longest_match"):
                    new[c] = [a if f else b for a, b, f in zip(old[c], new[c], farther, strict=True)]
            return {c: pa.array(new[c], types.get(c, pa.int64())) for c in made}

        kept = tuple(dict.fromkeys([*names.values(), *([text] if following else [])]))
        found = describe_texts(found, fields, describe, kept, (text, *(made if k else ())))
        if following:
            # Tasks hold one block at a time.
            found = cut_lineage(found)
            block.unpersist()
        block, k = following, k + 1
    n_hit = F.aggregate(
        F.sequence(F.lit(0), (F.size("hit_runs") / 2).cast("int")),
        F.lit(0).cast("long"),
        lambda total, i: total + F.coalesce(F.get("hit_runs", 2 * i + 1) - F.get("hit_runs", 2 * i), F.lit(0)),
    )
    return found.withColumn("n_hit", n_hit).select(
        *(F.col(n).alias(c) for c, n in names.items()),
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "item_ids",
        "hit_runs",
        "longest_match",
        "match_word",
    )


def item_blocks_shared(items: DataFrame, window: int, block_bytes: int) -> Iterator:
    """Each block of the benchmark as a broadcast variable; one without items if there are none."""
    context = items.sparkSession.sparkContext
    empty = True
    for block in item_blocks(items, window, block_bytes):
        empty = False
        yield context.broadcast(block)
    if empty:
        yield context.broadcast(read_items([None], [None], window))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that ``find_benchmark_matches`` does not call contaminated, with all their columns."""
    names = docs.columns
    plain = docs.toDF(*(c if c == "text" else f"_column_{i}" for i, c in enumerate(names)))
    found = find_benchmark_matches(plain, items, keep=tuple(plain.columns))
    return found.where(~F.col("contaminated")).select(plain.columns).toDF(*names)


def benchmark_matches_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark words in every document."""
    return find_benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
