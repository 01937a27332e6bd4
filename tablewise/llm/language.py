"""Language of texts by prediction with partial matching over bytes.

Each language has a context tree of its training bytes. A byte costs the bits that the tree gives it
after the three bytes before; where it never followed them, an escape is paid and the next shorter
context decides, down to eight bits for a byte that no context knows. The language that codes a text
in the fewest bits is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.columns import describe_texts
from tablewise.llm.words import TextSlice, byte_set, text_slices
from tablewise.session import cut_lineage
from tablewise.sources.tables import read_table

ORDER = 3
#: Byte sequences that the tree of one language keeps, the most frequent ones; others are coded
#: through shorter contexts. It bounds what is broadcast: 16 bytes a sequence and language.
MAX_NODES = 250_000
UNKNOWN = "und"

_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A))
_COMPACT_AT = 2_000_000


def byte_contexts(text: TextSlice) -> np.ndarray:
    """Each byte with the three before it in its row, as one number; a newline stands before a row."""
    data = text.data.astype(np.uint32)
    begins, ends = text.offsets[:-1], text.offsets[1:]
    out = data.copy()
    for back in range(1, ORDER + 1):
        earlier = np.full(len(data), 0x0A, np.uint32)
        earlier[back:] = data[:-back]
        for k in range(back):
            at = begins[begins + k < ends] + k
            earlier[at] = 0x0A
        out |= earlier << np.uint32(8 * back)
    return out


def count_contexts(docs: DataFrame, lang: str = "lang") -> DataFrame:
    """How often each language has each sequence of four bytes: (lang, gram, n), over whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[str, int] = {}
        keys, counts, size = [], [], 0

        def compact() -> None:
            nonlocal size
            all_keys, at = np.unique(np.concatenate(keys), return_inverse=True)
            sums = np.bincount(at, np.concatenate(counts), len(all_keys)).astype(np.int64)
            keys[:], counts[:], size = [all_keys], [sums], len(all_keys)

        for batch in batches:
            row_codes = np.array([codes.setdefault(x, len(codes)) for x in batch.column(1).to_pylist()], np.uint64)
            for text in text_slices(batch.column(0)):
                of_row = row_codes[text.first : text.first + text.rows]
                full = byte_contexts(text) | (np.repeat(of_row, np.diff(text.offsets)) << np.uint64(32))
                k, n = np.unique(full, return_counts=True)
                keys.append(k)
                counts.append(n)
                size += len(k)
                if size > _COMPACT_AT:
                    compact()
        if keys:
            compact()
            names = pa.array(list(codes))
            for at in range(0, size, 100_000):
                part = keys[0][at : at + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [
                        names.take(pa.array((part >> np.uint64(32)).astype(np.int64))),
                        pa.array((part & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                        pa.array(counts[0][at : at + 100_000]),
                    ],
                    names=["lang", "gram", "n"],
                )

    rows = docs.where(F.col("text").isNotNull() & F.col(lang).isNotNull()).select("text", F.col(lang).alias("lang"))
    return rows.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def frequent_contexts(counts: DataFrame, max_nodes: int) -> DataFrame:
    """Sequences of one to four bytes (lang, length, gram, n), at most ``max_nodes`` a language.

    Each language has a least count of its own, whatever the others hold; single bytes always stay.
    """
    grams = [F.struct(F.lit(k).alias("length"), F.col("gram").bitwiseAND((1 << (8 * k)) - 1).alias("gram")) for k in range(1, ORDER + 2)]
    every = counts.select("lang", "n", F.inline(F.array(*grams))).groupBy("lang", "length", "gram").agg(F.sum("n").alias("n"))
    every = cut_lineage(every)
    falling = Window.partitionBy("lang").orderBy(F.desc("n"))
    least = (
        every.groupBy("lang", "n")
        .agg(F.count("*").alias("nodes"))
        .withColumn("nodes", F.sum("nodes").over(falling))
        .where(F.col("nodes") <= max_nodes)
        .groupBy("lang")
        .agg(F.min("n").alias("least"))
    )
    return every.join(least, "lang", "left").where("length = 1 OR n >= least").drop("least")


class ContextTree:
    """Code lengths of bytes after their contexts in one language, frozen after training."""

    def __init__(self, length: np.ndarray, gram: np.ndarray, n: np.ndarray):
        self.grams: list[np.ndarray] = [np.zeros(1, np.int64)]
        self.bits: list[np.ndarray] = [np.full(1, 8.0, np.float32)]
        self.contexts: list[np.ndarray] = [np.zeros(0, np.int64)]
        self.escapes: list[np.ndarray] = [np.zeros(0, np.float32)]
        for size in range(1, ORDER + 2):
            order = np.flatnonzero(length == size)
            order = order[np.argsort(gram[order])]
            grams, count = gram[order], n[order]
            contexts, context = np.unique(grams >> 8, return_inverse=True)
            total = np.bincount(context, count, len(contexts))
            kinds = np.bincount(context, minlength=len(contexts))
            self.grams.append(grams)
            self.bits.append(np.log2((total + kinds)[context] / count).astype(np.float32))
            self.contexts.append(contexts)
            self.escapes.append(np.log2((total + kinds) / kinds).astype(np.float32))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each sequence of four; a sequence that is not known whole is cut to ever shorter contexts."""
        total = np.zeros(len(grams), np.float32)
        rest = np.arange(len(grams))
        for size in range(ORDER + 1, -1, -1):
            cut = grams[rest] & ((1 << (8 * size)) - 1)
            at = np.minimum(np.searchsorted(self.grams[size], cut), len(self.grams[size]) - 1)
            known = self.grams[size][at] == cut if len(self.grams[size]) else np.zeros(len(cut), bool)
            total[rest[known]] += self.bits[size][at[known]]
            rest, cut = rest[~known], cut[~known]
            if not len(rest):
                break
            contexts = self.contexts[size]
            if len(contexts):
                near = np.minimum(np.searchsorted(contexts, cut >> 8), len(contexts) - 1)
                total[rest] += np.where(contexts[near] == cut >> 8, self.escapes[size][near], 0)
        return total


class LanguageModel:
    """The context trees of all languages."""

    def __init__(self, lang: np.ndarray, length: np.ndarray, gram: np.ndarray, n: np.ndarray):
        names, code = np.unique(lang.astype(str), return_inverse=True) if len(lang) else (np.zeros(0, str), lang)
        self.langs = names.tolist()
        self.trees = [ContextTree(length[code == k], gram[code == k], n[code == k]) for k in range(len(names))]

    def code_lengths(self, text: TextSlice) -> np.ndarray:
        """Bits of every text of a slice under every language: one row per language."""
        out = np.zeros((len(self.langs), text.rows))
        filled = np.flatnonzero(np.diff(text.offsets))
        if len(filled) and self.langs:
            # Few of a slice's sequences differ, so each language codes every kind once; in order, they are found faster.
            grams = pa.array(byte_contexts(text)).dictionary_encode()
            kinds = grams.dictionary.to_numpy().astype(np.int64)
            order = np.argsort(kinds)
            of = np.argsort(order)[grams.indices.to_numpy()]
            for k, tree in enumerate(self.trees):
                bits = tree.code_lengths(kinds[order])[of]
                out[k, filled] = np.add.reduceat(bits, text.offsets[filled], dtype=np.float64)
        return out


def fit_languages(docs: DataFrame, lang: str = "lang", max_nodes: int = MAX_NODES) -> LanguageModel:
    """A context tree per language from every labelled text; ``max_nodes`` bounds each tree alone."""
    rows = frequent_contexts(count_contexts(docs, lang), max_nodes).toArrow()
    return LanguageModel(*(rows[c].to_numpy() for c in ("lang", "length", "gram", "n")))


def has_letter(text: TextSlice) -> np.ndarray:
    """Rows with a letter of any script."""
    sums = np.concatenate([[0], np.cumsum(_LETTERS[text.data], dtype=np.int64)])
    out = sums[text.offsets[1:]] > sums[text.offsets[:-1]]
    for row in np.flatnonzero(~out & (np.diff(text.offsets) > 1)).tolist():
        out[row] = any(c.isalpha() for c in text.data[text.offsets[row] : text.offsets[row + 1]].tobytes().decode())
    return out


def predict_language(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, lang_pred and score (the language's share of the likelihood, 0 to 1).

    Null texts and texts without a letter get 'und' and score 0, as does everything if no language was
    learned. Of languages that code a text equally well, the first by name wins. Texts of any length are
    coded whole; repeated rows are each predicted, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def describe(batch: pa.RecordBatch) -> dict:
        model = shared.value
        names = pa.array([*model.langs, UNKNOWN], pa.string())
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for text in text_slices(batch.column("text")):
            told = has_letter(text) & bool(model.langs)
            bits = model.code_lengths(text) if model.langs else np.zeros((1, text.rows))
            share = 1 / np.exp2(np.maximum(bits.min(0) - bits, -1000)).sum(0)
            best.append(np.where(told, bits.argmin(0), len(model.langs)))
            score.append(np.where(told, share, 0.0))
        return {"lang_pred": names.take(pa.array(np.concatenate(best))), "score": np.concatenate(score)}

    return describe_texts(docs, "lang_pred string, score double", describe, keep)


def document_language_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones.

    A checksum of doc_id holds a quarter out, on which the prediction can be judged.
    """
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    marked = docs.select("doc_id", held_out.alias("held_out"), "text", "lang")
    model = fit_languages(marked.where(~F.col("held_out")))
    return predict_language(marked, model, keep=("doc_id", "held_out"))
