"""Local-calendar period labels as Column expressions.

A period is the label ``YYYY-MM`` of a local (Bikram Sambat style) month.  Both
calendars have twelve months, so month arithmetic on the label is valid, but
day arithmetic is not: a local month can have 32 days.  Month arithmetic goes
through an integer month index ``year * 12 + month - 1``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names, months 1 to 12, in the spelling of the fiscal-year view.
FISCAL_VIEW_NAMES = ["Baishakh", "Jestha", "Ashadh", "Shrawan", "Bhadra", "Asoj",
                     "Kartik", "Mangsir", "Poush", "Magh", "Falgun", "Chaitra"]

# Month names, months 1 to 12, in the spelling of the history display.
HISTORY_NAMES = ["Baisakh", "Jestha", "Ashadh", "Shrawan", "Bhadra", "Ashoj",
                 "Kartik", "Mangsir", "Poush", "Magh", "Falgun", "Chaitra"]

# Month names, months 1 to 12, in the spelling of forecast answers (month 12 is lower case).
ANSWER_NAMES = ["Baisakh", "Jestha", "Ashad", "Shrawan", "Bhadra", "Ashoj",
                "Kartik", "Mangsir", "Poush", "Magh", "Falgun", "chaitra"]

NAME_STYLES = {"fiscal": FISCAL_VIEW_NAMES, "history": HISTORY_NAMES, "answer": ANSWER_NAMES}

# Lower-case spellings users type for each month (51 aliases); "marga" maps to
# month 10 by the established convention of these questions.
MONTH_ALIASES = {
    "baisakh": 1, "baisak": 1, "baishakh": 1, "baishak": 1, "baaisakh": 1,
    "jestha": 2, "jeshtha": 2, "jesth": 2, "jeth": 2,
    "asadh": 3, "asad": 3, "ashad": 3, "ashadh": 3, "asaadh": 3, "asar": 3,
    "shrawan": 4, "saun": 4, "shawan": 4, "sawan": 4, "shraban": 4,
    "bhadra": 5, "bhadau": 5, "bhadaw": 5, "bhad": 5,
    "asoj": 6, "ashoj": 6, "ashwin": 6, "ashoz": 6,
    "kartik": 7, "kattik": 7, "katik": 7, "kaatik": 7,
    "mangsir": 8, "mangshir": 8, "mansir": 8, "mangser": 8, "mangseer": 8,
    "poush": 9, "push": 9, "pous": 9, "posh": 9,
    "magh": 10, "mag": 10, "maag": 10, "marga": 10,
    "falgun": 11, "phalgun": 11, "falgoon": 11, "fagun": 11,
    "chaitra": 12, "chait": 12,
}

FISCAL_START_MONTH = 4

# Accepted raw label shapes: YYYY-M, YYYY-MM, YYYY/MM and YYYY-MM-DD (ASCII digits).
_LABEL_PATTERN = r"^([0-9]{4})(?:-([0-9]{1,2})|/([0-9]{2})|-([0-9]{2})-[0-9]{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_period(raw) -> Column:
    """Normalise a raw label to ``YYYY-MM``; NULL when the shape or month is invalid."""
    s = F.trim(_col(raw))
    ok = s.rlike(_LABEL_PATTERN)
    year = F.regexp_extract(s, _LABEL_PATTERN, 1)
    month_text = F.concat(F.regexp_extract(s, _LABEL_PATTERN, 2),
                          F.regexp_extract(s, _LABEL_PATTERN, 3),
                          F.regexp_extract(s, _LABEL_PATTERN, 4))
    month = month_text.try_cast("int")
    valid = ok & month.between(1, 12)
    return F.when(valid, F.concat(year, F.lit("-"), F.lpad(month.cast("string"), 2, "0")))


def period_year(label) -> Column:
    return F.substring(_col(label), 1, 4).try_cast("int")


def period_month(label) -> Column:
    return F.substring(_col(label), 6, 2).try_cast("int")


def make_period(year, month) -> Column:
    """``YYYY-MM`` from integer year and month columns."""
    return F.format_string("%04d-%02d", _col(year), _col(month))


def month_index(label) -> Column:
    """Months since year 0: ``year * 12 + month - 1``; consecutive months differ by 1."""
    return period_year(label) * 12 + period_month(label) - 1


def index_period(index) -> Column:
    """Inverse of ``month_index``."""
    i = _col(index)
    return make_period(F.floor(i / 12).cast("int"), (F.pmod(i, F.lit(12)) + 1).cast("int"))


def add_months_label(label, months) -> Column:
    m = months if isinstance(months, Column) else F.lit(months)
    return index_period(month_index(label) + m)


def quarter_of(month) -> Column:
    """Calendar quarter counted from month 1 (not from the fiscal start)."""
    return (F.floor((_col(month) - 1) / 3) + 1).cast("int")


def fiscal_year(year, month, start_month: int = FISCAL_START_MONTH) -> Column:
    """``Y-(Y+1)`` for months from the fiscal start on, else ``(Y-1)-Y``."""
    y, m = _col(year), _col(month)
    first = F.when(m >= start_month, y).otherwise(y - 1)
    return F.concat_ws("-", first.cast("string"), (first + 1).cast("string"))


def fiscal_position(month, start_month: int = FISCAL_START_MONTH) -> Column:
    """Zero-based position in the fiscal year: the start month is 0."""
    return F.pmod(_col(month) - start_month, F.lit(12)).cast("int")


def label_date(label) -> Column:
    """The label read as the Gregorian date ``YYYY-MM-01`` (a label, not a real day)."""
    return F.make_date(period_year(label), period_month(label), F.lit(1))


def label_weekday(label) -> Column:
    """Weekday of ``label_date``, Monday 0 to Sunday 6."""
    return F.weekday(label_date(label))


def month_name(month, style: str = "history") -> Column:
    """Month number to its name in one of the three spellings; NULL outside 1..12."""
    names = F.array(*[F.lit(n) for n in NAME_STYLES[style]])
    return F.try_element_at(names, _col(month).cast("int"))


def display_label(label, style: str = "history") -> Column:
    """For example ``2082-Baisakh``."""
    return F.concat(F.substring(_col(label), 1, 4), F.lit("-"),
                    month_name(period_month(label), style))


def alias_map(names: dict[str, int] | None = None) -> Column:
    """Month names, those users type unless others are given, as a literal map column."""
    items = []
    for alias, month in (MONTH_ALIASES if names is None else names).items():
        items += [F.lit(alias), F.lit(month)]
    return F.create_map(*items)


def period_key(date_col) -> Column:
    """``YYYY-MM`` of a date (for calendars whose labels follow the date's own months)."""
    return F.date_format(_col(date_col), "yyyy-MM")
