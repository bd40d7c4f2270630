"""Column expressions. All are built-in Spark functions, so they compile into
whole-stage generated code; none is a Python UDF."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- time -----------------------------------------------------------------

def utc_instant(value: str | dt.date | dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time ('2022-01-01' is midnight
    UTC), independent of the session time zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_today() -> dt.date:
    """Today's date in UTC, whatever the machine's time zone."""
    return dt.datetime.now(dt.timezone.utc).date()


def utc_hour(ts: ColumnOrName) -> Column:
    """Floor a timestamp to its UTC clock hour (session time zone ignored)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of a timestamp (session time zone ignored)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


# --- codes ----------------------------------------------------------------

def code_slice(code: ColumnOrName, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start+length-1`` (1-based) of a code, as
    stored; past the end gives empty text."""
    return F.substring(_col(code), start, length)


def code_suffix(code: ColumnOrName, length: int) -> Column:
    """The last ``length`` characters of a code."""
    return F.right(_col(code), F.lit(length))


def pad_code(code: ColumnOrName, width: int = 2, pad: str = "0") -> Column:
    """Left-pad a code to ``width`` characters ('7' -> '07'); longer codes are
    cut to their first ``width`` characters; null stays null."""
    return F.lpad(_col(code), width, pad)


def is_digits(code: ColumnOrName, width: int) -> Column:
    """True when the text is exactly ``width`` ASCII digits; null is false."""
    return F.coalesce(_col(code).rlike(rf"\A[0-9]{{{width}}}\z"), F.lit(False))


# --- labels ---------------------------------------------------------------

def null_default(c: ColumnOrName, default: str = "N/A") -> Column:
    return F.coalesce(_col(c), F.lit(default))


def recode(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Map listed labels to new ones; any other label, and null, passes
    through unchanged."""
    src = _col(c)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(src == old, F.lit(new)) if expr is None
                else expr.when(src == old, F.lit(new)))
    return src if expr is None else expr.otherwise(src)


def collapse_categories(c: ColumnOrName, keep: tuple[str, ...], other: str) -> Column:
    """Keep the listed labels; everything else, null included, becomes ``other``."""
    src = _col(c)
    return F.when(src.isin(*keep), src).otherwise(F.lit(other))


def participation_flag(vote_state: ColumnOrName, home_state: ColumnOrName,
                       vote_method: ColumnOrName) -> Column:
    """'voted' when the person voted in their own state with a recorded
    method, else 'didnt vote' (voting elsewhere counts as not voting here)."""
    return (F.when((_col(vote_state) == _col(home_state))
                   & _col(vote_method).isNotNull(), F.lit("voted"))
            .otherwise(F.lit("didnt vote")))


def list_label(base: str, threshold: ColumnOrName) -> Column:
    """'<base> > <threshold>' with the threshold as a plain integer."""
    return F.concat(F.lit(f"{base} > "), _col(threshold).cast("bigint").cast("string"))


def column_suffix(dimension: ColumnOrName, value: ColumnOrName) -> Column:
    """Column-name part for a pivoted value: '<dimension>_<value>' lower-cased,
    runs of spaces or hyphens turned into '_', other characters outside
    a-z, 0-9 and '_' removed ('didnt vote' -> 'didnt_vote', '65+' -> '65')."""
    raw = F.lower(F.concat(_col(dimension), F.lit("_"), _col(value)))
    return F.regexp_replace(F.regexp_replace(raw, r"[ \-]+", "_"), r"[^a-z0-9_]", "")


def python_column_suffix(dimension: str, value: str) -> str:
    """The same rule as :func:`column_suffix`, for naming columns on the driver."""
    import re
    raw = f"{dimension}_{value}".lower()
    return re.sub(r"[^a-z0-9_]", "", re.sub(r"[ \-]+", "_", raw))
