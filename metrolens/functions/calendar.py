"""Calendar columns: strict service-date parsing, weekday labels and day type.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
Labels never depend on the JVM locale: the weekday name comes from a fixed list, not from a
date format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four digits, a separator, two digits, the same separator, two digits; separator '-' or '/'.
DATE_TEXT_PATTERN = r"^[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}\z"
# The same shapes without a back-reference, which the regular expression engine checks faster.
_DATE_SHAPES = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z|^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"

# English three-letter weekday names, Monday first.
WEEKDAY_LABELS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

WEEKDAY = "Weekday"
WEEKEND = "Weekend"


def _date_fields(text: Column) -> tuple[Column, Column, Column, Column]:
    """(is a real date text, year, month, day) of a raw service-date text."""
    shaped = text.rlike(_DATE_SHAPES)
    y = F.substring(text, 1, 4).try_cast("int")
    m = F.substring(text, 6, 2).try_cast("int")
    d = F.substring(text, 9, 2).try_cast("int")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_days = (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    real = shaped & (y >= 1) & m.between(1, 12) & (d >= 1) & (d <= month_days)
    return real, y, m, d


def is_date_text(text: Column) -> Column:
    """True when the text is exactly ``DATE_TEXT_PATTERN`` (no trimming) and names a real day.

    Plain arithmetic on substrings rather than a regular expression and a date formatter:
    it runs on every raw row, so it has to be cheap.
    """
    return F.coalesce(_date_fields(text)[0], F.lit(False))


def date_of_valid_text(text: Column) -> Column:
    """The date of a text already known to pass ``is_date_text``."""
    _, y, m, d = _date_fields(text)
    return F.make_date(y, m, d)


def parse_service_date(text: Column) -> Column:
    """Date of a raw service-date text, or NULL when it is not a real calendar date
    (so 2025-09-31 and 2025-8-5 are NULL)."""
    real, y, m, d = _date_fields(text)
    return F.when(real, F.make_date(y, m, d))


def weekday_number(date: Column) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return (F.weekday(date) + F.lit(1)).cast("int")


def weekday_label_of_number(number: Column) -> Column:
    """'Mon' for 1 up to 'Sun' for 7."""
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), number)


def weekday_label(date: Column) -> Column:
    """'Mon' to 'Sun'."""
    return weekday_label_of_number(weekday_number(date))


def day_type(date: Column) -> Column:
    """'Weekend' for Saturday and Sunday, otherwise 'Weekday'. No holidays."""
    return F.when(F.weekday(date) >= 5, F.lit(WEEKEND)).otherwise(F.lit(WEEKDAY))


def in_window(date: Column, start: str, end: str) -> Column:
    """Inclusive date range; a NULL date is outside."""
    return date.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def midnight_after(date: Column, days: int) -> Column:
    """Midnight starting the day ``date + days``, as a timestamp without time zone."""
    return F.date_add(date, days).cast("timestamp_ntz")
