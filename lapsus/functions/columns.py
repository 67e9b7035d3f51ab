"""Scalar column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Reminder lead times: a subscription is due when the seconds left lie in one of
# these closed ranges; the label is the lead in days.
LEAD_RANGES = (
    (1, 1, 86400),  # lead_days 1: (0, 86400] seconds left
    (3, 172800, 259200),  # lead_days 3: [172800, 259200] seconds left
)

SENDER = "info@website.com"  # From address of every reminder
REMINDER_TEXT = ", your subscription is expiring soon"  # reminder body after the username


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_offset(as_of: int | Column, days: int) -> Column:
    """``as_of`` plus whole 86,400-second days, as epoch seconds."""
    base = F.lit(as_of).cast("long") if isinstance(as_of, int) else as_of.cast("long")
    return base + F.lit(days * SECONDS_PER_DAY)


def due_condition(validts: Column | str, as_of: int | Column) -> Column:
    """True when a subscription ending at ``validts`` is due for a reminder at ``as_of``.

    Written on the bare column against constants so that, with a literal
    ``as_of``, the whole OR of ranges is pushed into the Parquet scan. A NULL
    ``validts`` gives NULL, which a filter treats as not due; wrap the result in
    ``coalesce(..., false)`` where a definite boolean is needed.
    """
    v = _col(validts)
    if isinstance(as_of, int):
        bounds = [(F.lit(as_of + lo), F.lit(as_of + hi)) for _, lo, hi in LEAD_RANGES]
    else:
        a = as_of.cast("long")
        bounds = [(a + F.lit(lo), a + F.lit(hi)) for _, lo, hi in LEAD_RANGES]
    cond = None
    for lo, hi in bounds:
        part = (v >= lo) & (v <= hi)
        cond = part if cond is None else (cond | part)
    return cond


def lead_days(validts: Column | str, as_of: int | Column) -> Column:
    """Lead label (1 or 3) of a due subscription, NULL when not due."""
    v = _col(validts)
    a = F.lit(as_of).cast("long") if isinstance(as_of, int) else as_of.cast("long")
    expr = None
    for label, lo, hi in LEAD_RANGES:
        cond = (v >= a + F.lit(lo)) & (v <= a + F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.cast("int")


def text_key(c: Column | str) -> Column:
    """Case-insensitive comparison key: Unicode lower case, white space kept."""
    return F.lower(_col(c))


def is_success(status: Column | str) -> Column:
    """A payment status equal to 'success' ignoring case; NULL stays NULL."""
    return F.lower(_col(status)) == F.lit("success")


def payment_fails(status: Column | str) -> Column:
    """A payment fails unless its status is 'success' ignoring case; NULL status is no failure."""
    return F.coalesce(~is_success(status), F.lit(False))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """Fractional ``num / den``; a zero or NULL divisor gives NULL."""
    return F.try_divide(_col(num).cast("double"), F.coalesce(_col(den), F.lit(0)).cast("double"))


def utc_date_of_epoch(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_date_of_timestamp(c: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = SECONDS_PER_DAY * 1_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(micros_per_day)).cast("int"))


def render_message(username: Column | str) -> Column:
    """The reminder text for ``username``, used exactly as stored; NULL without one."""
    return F.concat(_col(username), F.lit(REMINDER_TEXT))


def flag(c: Column | str) -> Column:
    """A boolean flag as the 0/1 integer the job payload carries."""
    return _col(c).cast("int")


def encode_job(*cols: Column | str) -> Column:
    """A JSON object of the given columns; NULLs are written as null, not omitted."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})


def answer_rank(answered_at: Column | str, verdict: Column | str) -> Column:
    """One 64-bit number ordering answers by time, a false answer above a true one
    at the same time: ``2 * micros + (NOT verdict)``.

    ``max`` of it is the answer that applies (latest; false on a tie) and is a
    fixed-width aggregate, so Spark runs it as a hash aggregate.
    """
    rejected = (~_col(verdict)).cast("long")
    return F.unix_micros(_col(answered_at)) * F.lit(2) + rejected


def rank_verdict(rank: Column | str) -> Column:
    """The verdict encoded in an ``answer_rank``."""
    return _col(rank).bitwiseAND(F.lit(1)) == F.lit(0)


def rank_time(rank: Column | str) -> Column:
    """The answer time encoded in an ``answer_rank``."""
    return F.timestamp_micros(F.shiftright(_col(rank), 1))
