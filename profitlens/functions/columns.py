"""Column expressions used across the model.

All helpers return `Column` objects built from Spark built-ins, so they stay
inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

MONEY = DecimalType(18, 4)

# Surrounding white space as exported: space, tab, line breaks, vertical tab, form feed
# and the two no-break spaces.  Trimming is a character-set trim, not a regex.
EDGE_WS_CHARS = " \t\n\x0b\x0c\r\u00a0\u202f"
# The same set as a Spark SQL literal, written with escapes.
_EDGE_WS_SQL = "' \\t\\n\\u000B\\u000C\\r\\u00A0\\u202F'"
# Thousands separators removed from numbers: space and the two no-break spaces.
_NUMBER_SPACES_SQL = "' \\u00A0\\u202F'"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# Expression builders return Spark SQL text so a whole rule crosses to the JVM in
# one call; the Column helpers below wrap them with ``F.expr``.


def strip_ws_sql(x: str) -> str:
    return f"trim(BOTH {_EDGE_WS_SQL} FROM {x})"


def blank_to_sql(x: str, default: str) -> str:
    return f"coalesce(nullif({strip_ws_sql(x)}, ''), {sql_literal(default)})"


def tracking_key_sql(x: str) -> str:
    spaced = f"replace(coalesce({x}, ''), '\\u00A0', ' ')"
    return f"upper(trim(BOTH ' \\t' FROM {spaced}))"


def decimal_comma_sql(x: str, sqltype: str = "decimal(18,4)") -> str:
    cleaned = f"translate({x}, {_NUMBER_SPACES_SQL}, '')"
    return f"try_cast(replace({cleaned}, ',', '.') AS {sqltype})"


def _sql_of(c: str | Column) -> str | None:
    return sql_ident(c) if isinstance(c, str) else None


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding spaces, tabs and no-break spaces (``trim`` keeps the last two)."""
    if isinstance(c, str):
        return F.expr(strip_ws_sql(sql_ident(c)))
    return F.trim(c, F.lit(EDGE_WS_CHARS))


def blank_to(c: str | Column, default: str) -> Column:
    """Trimmed text, or ``default`` when null or empty."""
    if isinstance(c, str):
        return F.expr(blank_to_sql(sql_ident(c), default))
    s = strip_ws(c)
    return F.coalesce(F.nullif(s, F.lit("")), F.lit(default))


def tracking_key(c: str | Column) -> Column:
    """Join key of a tracking number.

    Null becomes '', no-break spaces become spaces, surrounding spaces and tabs
    are removed and the result is upper-cased, so case and padding never change
    the key.
    """
    if isinstance(c, str):
        return F.expr(tracking_key_sql(sql_ident(c)))
    s = F.replace(F.coalesce(c, F.lit("")), F.lit("\u00a0"), F.lit(" "))
    return F.upper(F.trim(s, F.lit(" \t")))


def parse_decimal_comma(c: str | Column, dtype=MONEY) -> Column:
    """Parse a French-formatted number such as ``1 234,50``; null when it does not parse."""
    if isinstance(c, str):
        t = dtype if isinstance(dtype, str) else dtype.simpleString()
        return F.expr(decimal_comma_sql(sql_ident(c), t))
    s = F.translate(c, " \u00a0\u202f", "")
    return F.replace(s, F.lit(","), F.lit(".")).try_cast(dtype)


def parse_day_first(c: str | Column) -> Column:
    """``dd/MM/yyyy`` to a date; null when empty or not a real date (31/02)."""
    return F.try_to_date(col_of(c), "dd/MM/yyyy")


def parse_iso_date_prefix(c: str | Column) -> Column:
    """Date from the first ten characters read as ``yyyy-MM-dd``; null when invalid."""
    return F.try_to_date(F.substring(col_of(c), 1, 10), "yyyy-MM-dd")


def yyyymm(d: str | Column) -> Column:
    d = col_of(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col_of(c), F.lit(0))


def money(c: str | Column) -> Column:
    return col_of(c).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Sum of a money column; an empty or all-null sum is 0."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(MONEY)


def ratio_or_null(num: str | Column, den: str | Column) -> Column:
    """``num / den`` in double; null when ``den`` is 0 or null."""
    return F.try_divide(col_of(num).cast(DoubleType()), col_of(den).cast(DoubleType()))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """``num / den`` in double; 0 when ``den`` is 0 or null (a null numerator stays null)."""
    n, d = col_of(num).cast(DoubleType()), col_of(den).cast(DoubleType())
    return F.when(F.coalesce(d, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.try_divide(n, d))


def growth(current: str | Column, prior: str | Column) -> Column:
    """Change over the signed prior value; null when the prior is 0 or absent."""
    cur, pri = col_of(current).cast(DoubleType()), col_of(prior).cast(DoubleType())
    return F.try_divide(cur - pri, pri)


def iso_weekday(d: str | Column) -> Column:
    """Monday = 1 … Sunday = 7."""
    return (F.weekday(col_of(d)) + 1).cast("int")


def monday_week(d: str | Column) -> Column:
    """Week number with weeks starting on Monday and restarting on 1 January.

    1 January is always week 1; the first Monday after it starts week 2.
    """
    d = col_of(d)
    return (F.floor((F.dayofyear(d) - 1 + F.weekday(F.trunc(d, "year"))) / 7) + 1).cast("int")


def only_digits(c: str | Column, length: int | None = None) -> Column:
    pattern = r"^[0-9]+$" if length is None else rf"^[0-9]{{{length}}}$"
    return col_of(c).rlike(pattern)
