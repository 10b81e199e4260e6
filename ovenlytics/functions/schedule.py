"""Date and time grammar of the order exports.

Supported cell shapes (after digits are made ASCII and the cell is stripped):

* dates ``yyyy-M-d`` (year first) and ``d-M-yy[yy]`` (day first, month first
  only when day first is impossible), with ``-`` or ``/``; two-digit years are 20yy;
* an optional time after a space or ``T``: ``H:mm[:ss]``, ``h:mm[:ss] a`` or
  ``h a``, where ``a`` is AM/PM or the Arabic markers ص (AM) and م (PM);
* an optional UTC offset (``Z``, ``+03:00``, ``+0300``), converted to the
  business time zone's wall clock.

Anything else (month names, ``tomorrow``, ``TBD``) does not parse.

Each cell is matched by one anchored regular expression whose groups are
captured in a single pass (``match_groups``); the pieces are then validated
and assembled in later ``select`` stages, which keeps every generated
expression small enough for whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A cell "holds a date" / "holds a time" when these match anywhere in it.
HAS_DATE = r"(?U)\b\d{4}[-/]\d{1,2}[-/]\d{1,2}\b|\b\d{1,2}[-/]\d{1,2}[-/]\d{2,4}\b"
HAS_TIME = r"(?iU)\b\d{1,2}:\d{2}\s*(am|pm|ص|م)?\b|\b\d{1,2}\s*(am|pm|ص|م)\b"

_ISO = r"(\d{4})[-/](\d{1,2})[-/](\d{1,2})"
_DMY = r"(\d{1,2})[-/](\d{1,2})[-/](\d{4}|\d{2})"
_CLOCK = r"(\d{1,2})(?::(\d{2}))?(?::(\d{2}))?(?:\.\d+)?\s*(am|pm|ص|م)?"
_OFFSET = r"(Z|z|[+-]\d{2}:?\d{2})"
# Groups: 1-3 year-first date, 4-6 day-first date, 7-10 clock, 11 offset.
STAMP = rf"(?:{_ISO}|{_DMY})(?:(?:\s*T\s*|\s+){_CLOCK})?\s*{_OFFSET}?"
STAMP_GROUPS = 11
# Groups: 1-4 clock; seconds allowed.
CLOCK = _CLOCK
CLOCK_GROUPS = 4
# Groups: 1 hour, 2 minutes, 3 marker; the shapes h:mm a, h a and H:mm only.
CLOCK_SHORT = r"(\d{1,2})(?::(\d{2}))?\s*(am|pm|ص|م)?"
CLOCK_SHORT_GROUPS = 3

_SEP = "\u0001"


def has_date(text: Column) -> Column:
    return text.rlike(HAS_DATE)


def has_time(text: Column) -> Column:
    return text.rlike(HAS_TIME)


def _marked(text: Column, pattern: str, groups: int, flags: str = "(?i)") -> Column:
    """A whole-cell match rewritten to its groups, each after a control character; other text as it is."""
    repl = "".join(f"{_SEP}${i}" for i in range(1, groups + 1))
    return F.when(text == "", text).otherwise(F.regexp_replace(text, f"{flags}^(?:{pattern})$", repl))


def _groups_of(marked: Column) -> Column:
    return F.when(marked.startswith(_SEP), F.split(F.substring(marked, 2, 1 << 30), _SEP, -1))


def match_groups(text: Column, pattern: str, groups: int, flags: str = "(?i)") -> Column:
    """Groups of a whole-cell match as an array of strings ("" for an unused group); null if no match.

    The match is rewritten to the groups joined by a control character, then split.  No pattern here
    matches an empty cell.
    """
    return _groups_of(_marked(text, pattern, groups, flags))


def _int(c: Column) -> Column:
    return F.nullif(c, F.lit("")).try_cast("int")


def _hour24(h: Column, marker: Column) -> Column:
    pm = F.lower(marker).isin("pm", "م")
    return F.when(marker == "", h).otherwise(F.pmod(h, F.lit(12)) + F.when(pm, 12).otherwise(0))


def _clock_struct(h_txt: Column, mi_txt: Column, s_txt: Column, marker: Column) -> Column:
    """struct(h, mi, s) in 24-hour form, or null when the pieces are not a valid time.

    A marker needs an hour of 1-12; without one the hour is 0-23 and minutes are required.
    """
    h, mi, s = _int(h_txt), F.coalesce(_int(mi_txt), F.lit(0)), F.coalesce(_int(s_txt), F.lit(0))
    valid = (mi <= 59) & (s <= 59) & F.when(marker != "", (h >= 1) & (h <= 12)).otherwise(
        (mi_txt != "") & (h <= 23))
    return F.when(valid, F.struct(_hour24(h, marker).alias("h"), mi.alias("mi"), s.alias("s")))


def _day(y: Column, m: Column, d: Column) -> Column:
    return F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def offset_minutes(offset: Column) -> Column:
    """``Z``/``+03:00``/``+0300`` to signed minutes east of UTC."""
    digits = F.regexp_replace(offset, "[^0-9]", "")
    mins = F.substring(digits, 1, 2).try_cast("int") * 60 + F.substring(digits, 3, 2).try_cast("int")
    return F.when(F.upper(offset) == "Z", F.lit(0)).otherwise(
        F.when(offset.startswith("-"), -mins).otherwise(mins))


def at_clock(day: Column, clock: Column) -> Column:
    """Timestamp of ``day`` at a clock struct; midnight when the clock is null."""
    return F.when(clock.isNull(), F.to_timestamp_ntz(day)).otherwise(
        F.try_make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), clock["h"], clock["mi"], clock["s"]))


def with_clock(df: DataFrame, src: str, out: str, short: bool = False) -> DataFrame:
    """Add ``out``: the bare time in column ``src`` as struct(h, mi, s), or null."""
    pattern, n = (CLOCK_SHORT, CLOCK_SHORT_GROUPS) if short else (CLOCK, CLOCK_GROUPS)
    g = f"_{out}_g"
    staged = df.withColumn(g, match_groups(F.col(src), pattern, n))
    parts = [F.get(F.col(g), i) for i in range(n)]
    if short:
        clock = _clock_struct(parts[0], parts[1], F.lit(""), parts[2])
    else:
        clock = _clock_struct(parts[0], parts[1], parts[2], parts[3])
    return staged.withColumn(out, F.when(F.col(g).isNotNull(), clock)).drop(g)


# Groups: 1-11 as STAMP, 12-15 a bare clock (with optional seconds).
CELL = rf"{STAMP}|{_CLOCK}"
CELL_GROUPS = STAMP_GROUPS + CLOCK_GROUPS


def with_stamp(df: DataFrame, src: str, out: str, tz: str) -> DataFrame:
    """Add ``out``: the whole-cell date-time of ``src`` on the ``tz`` wall clock, or null.

    Also adds ``<out>_clock`` (a time of day was written).
    """
    return with_cells(df, {out: src}, {}, tz)


def with_cells(df: DataFrame, stamps: dict, cells: dict, tz: str) -> DataFrame:
    """Parse schedule cells, each once; both mappings give the source column of every output.

    ``stamps`` hold whole-cell date-times: adds ``out`` (on the ``tz`` wall clock, or null) and
    ``<out>_clock`` (a time of day was written).  ``cells`` hold a date-time or a bare time: adds
    these and ``<out>_clk`` (the bare time as struct(h, mi, s), or null) and ``<out>_secs`` (it was
    written with seconds).  The columns are matched together and finished together, so that rows are
    copied less often; only the pieces of each are read in a step of its own, as one step for all
    would be too large to compile.
    """
    matched, parsed, stamped, scratch = [], [], [], []
    for out, src in {**stamps, **cells}.items():
        bare = out in cells
        g, day, clk, off = f"_{out}_g", f"_{out}_day", f"_{out}_sclk", f"_{out}_off"
        scratch += [f"_{out}_m", g, day, clk, off]
        matched.append(_marked(F.col(src), *((CELL, CELL_GROUPS) if bare else (STAMP, STAMP_GROUPS))).alias(f"_{out}_m"))
        p = [F.get(F.col(g), i) for i in range(CELL_GROUPS)]
        year_first = p[0] != ""
        is_stamp = year_first | (p[3] != "")
        y2 = p[5].try_cast("int")
        y = F.when(F.length(p[5]) == 2, y2 + 2000).otherwise(y2)
        a, b = p[3].try_cast("int"), p[4].try_cast("int")
        day_expr = F.when(year_first, _day(p[0].try_cast("int"), p[1].try_cast("int"), p[2].try_cast("int"))) \
            .otherwise(F.coalesce(_day(y, b, a), _day(y, a, b)))
        parsed.append([
            F.when(is_stamp, day_expr).alias(day),
            F.when(is_stamp & (p[6] != ""), _clock_struct(p[6], p[7], p[8], p[9])).alias(clk),
            (is_stamp & (p[6] != "")).alias(f"{out}_clock"),
            F.when(is_stamp, p[10]).alias(off),
        ])
        if bare:
            parsed[-1] += [
                F.when(F.col(g).isNotNull() & ~is_stamp, _clock_struct(p[11], p[12], p[13], p[14])).alias(f"{out}_clk"),
                (F.col(g).isNotNull() & ~is_stamp & (p[13] != "")).alias(f"{out}_secs"),
            ]
        naive = at_clock(F.col(day), F.col(clk))
        ok = F.col(day).isNotNull() & (~F.col(f"{out}_clock") | F.col(clk).isNotNull())
        utc = F.timestamp_add("MINUTE", -offset_minutes(F.col(off)), naive)
        local = F.when(F.col(off) == "", naive).otherwise(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc))
        stamped.append(F.when(ok, local).alias(out))
    outs = [*stamps, *cells]
    staged = df.select("*", *matched).select("*", *[_groups_of(F.col(f"_{o}_m")).alias(f"_{o}_g") for o in outs])
    for pieces in parsed:
        staged = staged.select("*", *pieces)
    return staged.select("*", *stamped).drop(*scratch)


def clock_of(ts: Column) -> Column:
    """struct(h, mi, s) of a timestamp's time of day, seconds dropped."""
    return F.when(ts.isNotNull(), F.struct(F.hour(ts).alias("h"), F.minute(ts).alias("mi"), F.lit(0).alias("s")))


def fmt_12h(ts: Column) -> Column:
    """``h:mm AM`` text of a timestamp."""
    return F.date_format(ts, "h:mm a")


def _h12(h: Column) -> Column:
    return F.when(F.pmod(h, F.lit(12)) == 0, 12).otherwise(F.pmod(h, F.lit(12)))


def _text(*parts) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])


def _ampm(h: Column) -> Column:
    return F.when(h < 12, "AM").otherwise("PM")


def fmt_clock_12h(clock: Column) -> Column:
    """``h:mm AM`` text of a clock struct."""
    return F.when(clock.isNotNull(), _text(
        _h12(clock["h"]), ":", F.lpad(clock["mi"].cast("string"), 2, "0"), " ", _ampm(clock["h"])))


def iso_date(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def hour_range(hour: Column, no_time: str) -> Column:
    """``5:00 PM - 6:00 PM``; hour 23 ends at ``12:00 AM``."""
    end = F.pmod(hour + 1, F.lit(24))
    return F.when(hour.isNull(), F.lit(no_time)).otherwise(
        _text(_h12(hour), ":00 ", _ampm(hour), " - ", _h12(end), ":00 ", _ampm(end)))


def hour_label(hour: Column, no_time: str) -> Column:
    """``5-6 PM``: both 12-hour numbers, with the marker of the end hour."""
    end = F.pmod(hour + 1, F.lit(24))
    return F.when(hour.isNull(), F.lit(no_time)).otherwise(
        _text(_h12(hour), "-", _h12(end), " ", _ampm(end)))


def minutes_between(start: Column, end: Column) -> Column:
    """Signed minutes from ``start`` to ``end`` as a double (to the microsecond)."""
    return F.timestamp_diff("MICROSECOND", start, end) / 60_000_000.0
