"""Column jobs that clean and parse raw text.

Each job takes a DataFrame and the names of the columns to treat and
returns a DataFrame; the underlying ``*_expr`` builders return native
Spark ``Column`` expressions, so everything stays inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _apply(df: DataFrame, cols: Iterable[str], fn, suffix: str | None) -> DataFrame:
    return df.withColumns({(c if suffix is None else f"{c}{suffix}"): fn(F.col(c)) for c in cols})


# --- Yes/no flags ------------------------------------------------------------

def dutch_bool_expr(col: str | Column) -> Column:
    """Trimmed, lower-cased ``ja`` is true, ``nee`` false, anything else NULL."""
    v = F.lower(F.trim(_c(col)))
    return F.when(v == "ja", F.lit(True)).when(v == "nee", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def normalize_booleans(df: DataFrame, cols: Iterable[str], suffix: str | None = None) -> DataFrame:
    return _apply(df, cols, dutch_bool_expr, suffix)


# --- Place names -------------------------------------------------------------

def place_name_expr(col: str | Column) -> Column:
    """Title-case an all-upper-case place name by Dutch conventions.

    A value holding any lower-case letter is returned as is. Otherwise each
    word, split at spaces and hyphens, gets an upper-case first letter and a
    lower-case rest; a last word of exactly two letters (a province code
    such as ``UT``) stays upper case; a leading ``Ij`` becomes ``IJ``.
    White space is kept as it is, so the job is idempotent.
    """
    c = _c(col)
    # Pieces keep their trailing delimiter, so joining them restores the text.
    pieces = F.split(c, r"(?<=[ \-])")
    titled = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    joined = F.array_join(titled, "")
    suffix = F.regexp_extract(c, r"(?:^|[ \-])(\p{L}{2})$", 1)
    with_suffix = F.when(
        suffix != "", F.concat(F.substring(joined, 1, F.length(joined) - 2), F.upper(suffix))
    ).otherwise(joined)
    repaired = F.regexp_replace(with_suffix, r"^Ij", "IJ")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c != F.upper(c), c).otherwise(repaired)


def normalize_place_names(df: DataFrame, cols: Iterable[str], suffix: str | None = None) -> DataFrame:
    return _apply(df, cols, place_name_expr, suffix)


# --- Free text ---------------------------------------------------------------

def clean_text_expr(col: str | Column) -> Column:
    """Trim, lower-case by Unicode rules and collapse white-space runs to one space.

    White space here is space, tab, newline, carriage return and form
    feed; vertical tabs, no-break spaces and dashes are kept.
    """
    ws = r"[ \t\n\r\f]"
    c = _c(col)
    stripped = F.regexp_replace(c, rf"^{ws}+|{ws}+$", "")
    return F.lower(F.regexp_replace(stripped, rf"{ws}+", " "))


def normalize_text(df: DataFrame, cols: Iterable[str], suffix: str | None = None) -> DataFrame:
    return _apply(df, cols, clean_text_expr, suffix)


# --- Clock text --------------------------------------------------------------

def clock_12h_expr(col: str | Column) -> Column:
    """``h:mm:ss am|pm`` to 24-hour ``HH:mm:ss``; NULL without an am/pm suffix.

    12 am is hour 00 and 12 pm hour 12; the suffix is case-insensitive.
    """
    c = _c(col)
    pattern = r"^\s*(\d{1,2}):(\d{2}):(\d{2})\s*([aApP][mM])\s*$"
    matched = c.rlike(pattern)
    hour = F.regexp_extract(c, pattern, 1).try_cast("int")
    rest = F.concat(F.lit(":"), F.regexp_extract(c, pattern, 2), F.lit(":"), F.regexp_extract(c, pattern, 3))
    is_pm = F.lower(F.regexp_extract(c, pattern, 4)) == "pm"
    hour24 = (hour % 12) + F.when(is_pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(matched, F.concat(F.lpad(hour24.cast("string"), 2, "0"), rest))


def normalize_clock_12h(df: DataFrame, cols: Iterable[str], suffix: str | None = None) -> DataFrame:
    return _apply(df, cols, clock_12h_expr, suffix)


def _clock_parts_seconds(clock: Column) -> Column:
    """Seconds of day of an ``H[H]:mm[:ss]`` text; NULL for any other text.

    One zone-free timestamp parse on a fixed day, kept small because the
    optimizer may copy this expression into pushed-down filters.
    """
    ts = F.try_to_timestamp(F.concat(F.lit("1970-01-01 "), clock), F.lit("yyyy-MM-dd H:mm[:ss]"))
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("int")


def mixed_time_seconds_expr(col: str | Column) -> Column:
    """Seconds of day from a full ``yyyy-MM-dd HH:mm:ss`` text or a bare ``HH:mm[:ss]``.

    Text of neither shape is NULL.
    """
    t = F.trim(_c(col))
    clock = F.when(F.substring(t, 5, 1) == "-", F.substring(t, 12, 8)).otherwise(t)
    return _clock_parts_seconds(clock)


def parse_mixed_times(df: DataFrame, cols: Iterable[str], suffix: str | None = None) -> DataFrame:
    return _apply(df, cols, mixed_time_seconds_expr, suffix)


def clock_text_expr(seconds: str | Column) -> Column:
    """Seconds of day to ``HH:mm:ss``; the end of day (86,400) prints as ``00:00:00``."""
    s = _c(seconds)

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    hours = F.pmod(F.floor(s / 3600), F.lit(24))
    minutes = F.floor(F.pmod(s, F.lit(3600)) / 60)
    return F.concat(two(hours), F.lit(":"), two(minutes), F.lit(":"), two(F.pmod(s, F.lit(60))))


def clock_text_seconds_expr(col: str | Column) -> Column:
    """Seconds of day of an ``HH:mm[:ss]`` text, NULL when malformed."""
    return _clock_parts_seconds(F.trim(_c(col)))


# --- Dates and numbers -------------------------------------------------------

def day_first_date_expr(col: str | Column, strict: bool = False, label: str | None = None) -> Column:
    """A ``d/M/yyyy`` date (padded or not).

    Tolerant mode gives NULL for anything else; strict mode fails the job on
    a non-NULL value that does not parse.
    """
    c = _c(col)
    parsed = F.try_to_date(c, "d/M/yyyy")
    if not strict:
        return parsed
    name = label or "date"
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {name}: "), c)),
    ).otherwise(parsed)


def parse_dates(df: DataFrame, cols: Iterable[str], strict: bool = False, suffix: str | None = None) -> DataFrame:
    return df.withColumns(
        {(c if suffix is None else f"{c}{suffix}"): day_first_date_expr(c, strict, c) for c in cols}
    )


def iso_date_expr(col: str | Column, strict: bool = True, label: str = "date") -> Column:
    c = _c(col)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    if not strict:
        return parsed
    return F.when(
        c.isNotNull() & parsed.isNull(), F.raise_error(F.concat(F.lit(f"unparseable {label}: "), c))
    ).otherwise(parsed)


def local_timestamp_expr(col: str | Column) -> Column:
    """Text as a zone-free timestamp (ISO with ``T`` or a space); NULL when unparseable."""
    c = F.trim(_c(col))
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}"), c.try_cast("timestamp_ntz"))


def resource_number_expr(col: str | Column, strict: bool = False, last_char_only: bool = False) -> Column:
    """The integer of the trailing digits of a resource label (``Baan 12`` -> 12).

    Tolerant mode gives NULL when there are none (``COURT-X``); strict mode
    fails the job. ``last_char_only`` reads just the final character.
    """
    c = _c(col)
    digits = F.regexp_extract(c, r"(\d)$" if last_char_only else r"(\d+)$", 1)
    number = F.when(digits != "", digits.cast("bigint"))
    if not strict:
        return number
    return F.when(c.isNull(), F.lit(None).cast("bigint")).when(
        digits == "", F.raise_error(F.concat(F.lit("no resource number in: "), c))
    ).otherwise(number)


def extract_resource_number(df: DataFrame, col: str, out: str, strict: bool = False) -> DataFrame:
    return df.withColumn(out, resource_number_expr(col, strict))


def narrow_number_expr(col: str | Column, digits: int, to: str = "int") -> Column:
    """Round half up to an integer of at most ``digits`` digits, then cast.

    A value that does not fit fails the job (ANSI overflow), as a declared
    precision should.
    """
    return _c(col).cast(f"decimal({digits},0)").cast(to)


def tolerant_double_expr(col: str | Column) -> Column:
    """Numeric text as a double; NULL when the text is not a number."""
    return _c(col).try_cast("double")


def coerce_numbers(df: DataFrame, spec: Mapping[str, tuple[int, str]]) -> DataFrame:
    """Narrow each column to ``(digits, type)``, e.g. ``{"seed": (4, "int")}``."""
    return df.withColumns({c: narrow_number_expr(c, d, t) for c, (d, t) in spec.items()})


def count_delimited_expr(col: str | Column, sep: str = ",") -> Column:
    """Number of ``sep`` characters plus one; NULL stays NULL."""
    c = _c(col)
    return (F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit("")))).cast("int") + 1


def count_delimited(df: DataFrame, col: str, out: str, sep: str = ",") -> DataFrame:
    return df.withColumn(out, count_delimited_expr(col, sep))
