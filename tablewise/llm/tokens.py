"""Token counts of texts under a byte-pair vocabulary read from a rank file."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pieces that the vocabulary's own tokenizer splits a text into before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def rank_path(path: str | None = None) -> str:
    """The rank file: ``path``, or the default vocabulary in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, loaded once per Python process."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(texts: pa.Array, path: str) -> np.ndarray:
    """Tokens of every text; 0 for null."""
    encode = encoding(path).encode_ordinary
    return np.array([len(encode(t.as_py() or "")) for t in texts], np.int64)
