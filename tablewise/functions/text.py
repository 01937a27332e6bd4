"""Text expressions: token rules, text statistics, stop words and stemming.

Tokenizing, counting and stop-word removal are native regular-expression and
array expressions. Only stemming runs in Python: an iterator pandas UDF that
receives Arrow batches of token arrays and keeps a per-task cache of stems.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space: ASCII blanks, next line, no-break and typographic spaces.
WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
# Word characters: Unicode letters, digits (any numeric character) and underscore.
WORD = r"\p{L}\p{N}_"
# Letters and digits, the token alphabet of normalized messages.
ALNUM = r"\p{L}\p{N}"

WORDS_PATTERN = f"[{WORD}]+|[^{WORD}{WS}]+"
TOKEN_PATTERN = f"[{ALNUM}]+"
TERM_PATTERN = f"[{WORD}]{{2,}}"


def english_stop_words() -> list[str]:
    """Spark's built-in English list of 181 function words."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def n_words(text: Column) -> Column:
    """Runs of word characters plus runs of other non-blank characters."""
    return F.regexp_count(text, F.lit(WORDS_PATTERN)).cast("int")


def n_sentences(text: Column) -> Column:
    """Pieces with a non-blank character after cutting after each run of . ! ?

    Every piece that ends in a run of terminators counts (the run itself is not
    blank), plus the tail after the last run when it holds a non-blank character.
    """
    runs = F.regexp_count(text, F.lit("[.!?]+"))
    tail = F.regexp_extract(text, "([^.!?]*)$", 1)
    return (runs + F.when(tail.rlike(f"[^{WS}]"), 1).otherwise(0)).cast("int")


def tokens(text: Column, stop_words: list[str] | None = None) -> Column:
    """Lower-cased runs of letters and digits, stop words removed, order and repeats kept."""
    stops = english_stop_words() if stop_words is None else stop_words
    raw = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    if not stops:
        return raw
    stop_arr = F.array(*[F.lit(w) for w in sorted(set(stops))])
    return F.filter(raw, lambda t: ~F.array_contains(stop_arr, t))


def terms(text: Column) -> Column:
    """Lower-cased runs of two or more word characters."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0)


def split_words(text: Column) -> Column:
    """Split on white-space runs with no empty tokens."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[^{WS}]+"), 0)


def _ship_with_closure() -> None:
    """Send the stemmer module by value, so Python workers need no install."""
    from pyspark import cloudpickle

    import tablewise.functions.porter as porter

    cloudpickle.register_pickle_by_value(porter)


def _stemmer(as_array: bool):
    _ship_with_closure()
    from tablewise.functions.porter import stem as porter_stem

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict[str, str] = {}

        def one(word: str) -> str:
            s = cache.get(word)
            if s is None:
                s = porter_stem(word)
                if len(cache) < 500_000:
                    cache[word] = s
            return s

        for arrays in batches:
            if as_array:
                yield pd.Series([None if a is None else [one(w) for w in a] for a in arrays])
            else:
                yield pd.Series([None if a is None else " ".join(one(w) for w in a) for a in arrays])

    rtype = T.ArrayType(T.StringType()) if as_array else T.StringType()
    return F.pandas_udf(run, rtype)


def stem_join(token_array: Column) -> Column:
    """Porter stems of a token array, joined with single spaces."""
    return _stemmer(False)(token_array)


def stem_tokens(token_array: Column) -> Column:
    """Porter stems of a token array, as an array."""
    return _stemmer(True)(token_array)
