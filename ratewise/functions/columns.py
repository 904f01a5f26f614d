"""Column expressions for ratings, titles and times.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming fields of delivered text.
WHITE_SPACE = " \t\n\r\f\u000b"

# The rating scale: half stars from 0.5 to 5.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
# The half-star values on that scale.
HALF_STARS = [0.5, 1.5, 2.5, 3.5, 4.5]

PLAIN_INTEGER = r"^[0-9]+$"
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
SIGNED_INTEGER = r"^[+-]?[0-9]+$"
SIGNED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim white space, including tabs and carriage returns, from both ends."""
    return F.trim(col_(c), F.lit(WHITE_SPACE))


def parse_integer(c: Column | str, pattern: str = PLAIN_INTEGER) -> Column:
    """Text to bigint when it is a plain decimal integer that fits, else null."""
    c = col_(c)
    return F.when(c.rlike(pattern), c.try_cast("bigint"))


def parse_decimal(c: Column | str, pattern: str = PLAIN_DECIMAL) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    c = col_(c)
    return F.when(c.rlike(pattern), c.try_cast("double"))


def on_rating_scale(c: Column | str) -> Column:
    """True for ratings of 0.5 to 5 in half steps; false for others and null."""
    return F.coalesce(col_(c).isin(RATING_SCALE), F.lit(False))


def is_half_star(c: Column | str) -> Column:
    return col_(c).isin(HALF_STARS)


def split_fixed(c: Column | str, sep: str, n: int) -> list[Column]:
    """Exactly ``n`` fields split at the first ``n - 1`` separators.

    The last field keeps the remainder, including further separators; missing
    fields are the empty string.
    """
    parts = F.split(col_(c), regex_literal(sep), n)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(n)]


def regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)


def release_year(title: Column | str) -> Column:
    """The four characters just before a title's last one, as an int.

    Null when the title has fewer than five characters or those four are not
    all digits, so ``"Blue Anvil (1995)"`` gives 1995 and ``"No Year"`` null.
    """
    t = col_(title)
    four = F.substring(t, F.length(t) - 4, F.lit(4))
    return F.when((F.length(t) >= 5) & four.rlike("^[0-9]{4}$"), four.cast("int"))


def title_without_year(title: Column | str) -> Column:
    """The title without its last six characters, keeping the space before ``(year)``."""
    t = col_(title)
    return F.when(F.length(t) > 6, F.substring(t, F.lit(1), F.length(t) - 6)).otherwise(
        F.when(t.isNotNull(), F.lit(""))
    )


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds to a timestamp (instants; shown in the session time zone)."""
    return F.timestamp_seconds(col_(c))


def year_text(ts: Column | str) -> Column:
    """Four-digit calendar year of a timestamp as text, in the session time zone."""
    return F.date_format(col_(ts), "yyyy")


def present(c: Column | str) -> Column:
    """True when a floating value is neither null nor NaN."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)
