"""Day-first dates as the source writes them.

Due dates are zero padded (``03-02-2021``) but payment dates usually are not
(``3-02-2021``); both parse. Parsing splits the text and builds the date with
``make_date``, which stays in generated code and is several times cheaper
than a pattern-based parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_PADDED = "dd-MM-yyyy"
DAY_FIRST_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(col: Column) -> tuple[Column, Column, Column]:
    # get and try_cast: the optimizer may evaluate these before the shape check.
    p = F.split(col, "-", 3)
    return F.get(p, 2).try_cast("int"), F.get(p, 1).try_cast("int"), F.get(p, 0).try_cast("int")


def _days_in_month(y: Column, m: Column) -> Column:
    leap = ((F.pmod(y, F.lit(4)) == 0) & (F.pmod(y, F.lit(100)) != 0)) | (F.pmod(y, F.lit(400)) == 0)
    return (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def _valid(y: Column, m: Column, d: Column) -> Column:
    return m.between(1, 12) & (d >= 1) & (d <= _days_in_month(y, m)) & (y >= 1)


def _sql_try(name: str) -> str:
    """The tolerant parse as one SQL expression over column ``name``, the same
    logic as the column-built form (built in one call instead of dozens)."""
    c = f"`{name}`"
    y, m, d = (f"try_cast(get(split({c}, '-', 3), {i}) AS INT)" for i in (2, 1, 0))
    leap = f"((pmod({y}, 4) = 0 AND pmod({y}, 100) <> 0) OR pmod({y}, 400) = 0)"
    days = f"CASE WHEN {m} = 2 THEN CASE WHEN {leap} THEN 29 ELSE 28 END WHEN {m} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    valid = f"{m} BETWEEN 1 AND 12 AND {d} >= 1 AND {d} <= {days} AND {y} >= 1"
    return f"CASE WHEN {c} RLIKE '{DAY_FIRST_SHAPE}' AND {valid} THEN make_date({y}, {m}, {d}) END"


def parse_day_first(c: Column | str) -> Column:
    """Parse day-first text strictly: null stays null; any other text that is
    not a calendar date fails the job with the value in the message."""
    if isinstance(c, str):
        fail = f"CAST(CASE WHEN `{c}` IS NOT NULL THEN raise_error(concat('not a day-first date: ', `{c}`)) END AS DATE)"
        return F.expr(f"coalesce({_sql_try(c)}, {fail})")
    col = _col(c)
    fail = F.when(col.isNotNull(), F.raise_error(F.concat(F.lit("not a day-first date: "), col))).cast("date")
    # The check runs only when parsing gave null; keeping it out of the
    # parse expression keeps the common path fast.
    return F.coalesce(try_parse_day_first(col), fail)


def try_parse_day_first(c: Column | str) -> Column:
    """Parse day-first text, giving null for text that is not a calendar date."""
    if isinstance(c, str):
        return F.expr(_sql_try(c))
    col = _col(c)
    y, m, d = _parts(col)
    return F.when(col.rlike(DAY_FIRST_SHAPE) & _valid(y, m, d), F.make_date(y, m, d))


def format_day_first(c: Column | str) -> Column:
    """Render a date as zero-padded ``dd-MM-yyyy`` text."""
    return F.date_format(_col(c), DAY_FIRST_PADDED)


def month_of(c: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(c), "month")
