"""Column expressions: dates and cyclic time, numbers, labels and row-wise arg-max.

Everything here is a native Spark expression (no Python UDF), so it runs inside
whole-stage codegen and is pushed through the optimizer like any built-in.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Periods of the cyclic time encodings: hour of day, minute of hour, day (the
# source encodes day of month over 365), month of year.
CYCLE_PERIODS = {"hour": 24, "minute": 60, "day": 365, "month": 12}

# Any Unicode white space, including no-break space, at either end of a text.
_EDGE_SPACE = r"^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$"


def cyclic(x: Column, period: float) -> tuple[Column, Column]:
    """sin and cos of 2*pi*x/period."""
    angle = F.lit(2 * math.pi) * x.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def date_parts(ts: Column) -> dict[str, Column]:
    return {"year": F.year(ts), "month": F.month(ts), "day": F.dayofmonth(ts)}


def wall_clock(ts: Column) -> Column:
    """Microseconds that a clock on the wall would count from the start of 1970 to ``ts``.

    Unlike seconds of a time stamp, they do not depend on a time zone or skip when clocks change.
    """
    second = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return F.unix_date(F.to_date(ts)).cast("long") * 86_400_000_000 + (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1_000_000 + second


def strip_all(c: Column) -> Column:
    """Remove surrounding white space of any kind (tabs, newlines, no-break spaces)."""
    return F.regexp_replace(c, "(?U)" + _EDGE_SPACE, "")


def text_to_date(text: Column, strict: bool = False) -> Column:
    """The date that a text like 2018-01-31 names, NULL if it names no real one.

    With ``strict``, a text that is neither empty nor a date stops the job with an error that quotes it.
    """
    date = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))
    if not strict:
        return date
    error = F.raise_error(F.concat(F.lit("not a date: "), text)).cast("date")
    return F.when(date.isNull() & (text != ""), error).otherwise(date)


_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(c: Column) -> Column:
    """Text to DOUBLE after stripping; text that is no plain decimal number gives NULL.

    Spark's own cast also reads ``12d``, ``NaN`` and ``0x1p3`` as numbers.
    """
    text = strip_all(c)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def round_half_even(c: Column) -> Column:
    """Round half to even, then to a whole number (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(c, 0).cast("long")


def truncate_to_label(score: Column, names: Sequence[str], default: str) -> Column:
    """Truncate a score toward zero; 0..len(names)-1 name a class, anything else ``default``."""
    k = score.cast("long")
    out = F.lit(default)
    for i in reversed(range(len(names))):
        out = F.when(k == i, F.lit(names[i])).otherwise(out)
    return F.when(score.isNull(), F.lit(None)).otherwise(out)


def argmax_name(names: Sequence[str], values: Sequence[Column]) -> Column:
    """Name of the largest value in a row; the first in ``names`` order on ties."""
    arr = F.array(*[v.cast("double") for v in values])
    pos = F.array_position(arr, F.array_max(arr))
    return F.get(F.array(*[F.lit(n) for n in names]), (pos - 1).cast("int"))
