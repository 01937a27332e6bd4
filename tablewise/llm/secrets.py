"""Credentials and random-looking strings in texts, with their positions."""

from __future__ import annotations

import hashlib
import re
from itertools import islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewise.llm.columns import describe_texts
from tablewise.llm.tokens import encoding, rank_path
from tablewise.sources.tables import read_table

#: Kinds in the order that breaks ties between spans starting at one place.
KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: Strings that look random but name something: digests in upper case, and UUIDs.
KNOWN_IDENTIFIER = re.compile(
    r"(?<![A-Za-z0-9])([0-9A-F]{64}|[0-9A-F]{40}|[0-9A-F]{32}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(?![A-Za-z0-9])"
)
NUMBERS = re.compile(r"[0-9_/+-]+")
#: What stands between the separators of paths and compound names.
PIECE = re.compile(r"[^/_-]+")
SEPARATOR = re.compile(r"[/_-]")
#: Written words take more characters than this for each token; random strings take fewer.
MAX_CHARS_PER_TOKEN = 2.0
MIN_RANDOM_CHARS = 20


def looks_random(run: str, encode, most: float = MAX_CHARS_PER_TOKEN) -> bool:
    """Whether a vocabulary of written words needs many tokens for ``run``, and it is long and no mere number."""
    return len(run) >= MIN_RANDOM_CHARS and not NUMBERS.fullmatch(run) and len(run) < most * len(encode(run))


def dense_stretches(pieces: list[tuple[int, int, float]]) -> list[tuple[int, int]]:
    """(start, end) of the stretches of ``pieces`` (start, end, score) with the greatest sums of scores.

    No stretch gets a greater sum by growing or shrinking, so words around a key stay outside, and a key
    with separators in it stays in one piece.
    """
    done: list[tuple[int, int, float, float]] = []
    found: list[tuple[int, int, float, float]] = []
    total = 0.0
    for start, end, score in pieces:
        below, total = total, total + score
        if score <= 0:
            continue
        at = len(found) - 1
        while at >= 0:
            if found[at][2] >= below:
                at -= 1
            elif found[at][3] < total:
                start, below = found[at][0], found[at][2]
                del found[at:]
                at -= 1
            else:
                break
        if at < 0:  # No later piece can join a stretch that began above this sum.
            done += found
            found = []
        found.append((start, end, below, total))
    return [(start, end) for start, end, _, _ in done + found]


def random_parts(run: str, taken: list[tuple[int, int]], encode, most: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, int]]:
    """(start, end) of what looks random in ``run``: all of it, or stretches of its pieces.

    Known identifiers never count, nor do pieces that a span of ``taken`` overlaps. What stands on either
    side of these is tested by itself.
    """
    outside = [m.span() for m in KNOWN_IDENTIFIER.finditer(run)]
    for start, end in taken:
        rest = SEPARATOR.search(run, max(end, 0))
        outside.append((max(run.rfind(c, 0, max(start, 0)) for c in "/_-") + 1, rest.start() if rest else len(run)))
    parts, at = [], 0
    for low, high in [*sorted(outside), (len(run), len(run))]:
        if looks_random(run[at:low], encode, most):
            parts.append((at, low))
        elif low - at >= MIN_RANDOM_CHARS:
            pieces = [(m.start(), m.end(), most * len(encode(m[0])) - len(m[0])) for m in PIECE.finditer(run, at, low)]
            if len(pieces) > 1:
                parts += [(a, b) for a, b in dense_stretches(pieces) if looks_random(run[a:b], encode, most)]
        at = max(at, high)
    return parts


def find_secrets(text: str, encode, most: float = MAX_CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """(start, kind index, end) of every secret, in code points, sorted."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    taken = sorted((start, end) for start, _, end in spans)
    at = 0
    for m in LONG_RUN.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        over = takewhile(lambda span: span[0] < m.end(), islice(taken, at, None))
        inside = [(start - m.start(), end - m.start()) for start, end in over if end > m.start()]
        spans += [(m.start() + a, 3, m.start() + b) for a, b in random_parts(m[0], inside, encode, most)]
    return sorted(spans)


def scan_secrets(docs: DataFrame, max_chars_per_token: float = MAX_CHARS_PER_TOKEN, vocabulary: str | None = None) -> DataFrame:
    """Secrets of every document, from patterns and from how badly a vocabulary compresses a string.

    Returns doc_id, n_assign, n_access, n_hex, n_random, base_sha256 (digest of the pattern spans) and
    spans, all as kind:start:end joined by commas in order of start. Pattern spans always stay; a
    random-looking string counts where no pattern span overlaps it. Null and empty texts have no spans;
    repeated rows are scanned each.
    """
    path = rank_path(vocabulary)

    def describe(batch: pa.RecordBatch) -> dict:
        encode = encoding(path).encode_ordinary
        found = [find_secrets(t.as_py() or "", encode, max_chars_per_token) for t in batch.column("text")]
        told = [[f"{KINDS[k]}:{a}:{b}" for a, k, b in spans] for spans in found]
        base = [",".join(x for x in spans if not x.startswith("random")) for spans in told]
        counts = {f"n_{kind}": pa.array([sum(s[1] == k for s in x) for x in found], pa.int64()) for k, kind in enumerate(KINDS)}
        return counts | {
            "base_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base], pa.string()),
            "spans": pa.array([",".join(x) for x in told], pa.string()),
        }

    fields = ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string"
    return describe_texts(docs, fields, describe)


def document_secrets_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return scan_secrets(read_table(spark, sf_dir, "documents"))
