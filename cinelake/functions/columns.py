"""Scalar column rules of the catalogue, as plain Spark expressions.

Every rule here is NULL-safe and never throws under ANSI mode: text that does
not fit a type becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number as the extract files write it: optional sign, digits, and an
# optional ".0" tail left behind when a column was written as floating point.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0)?\z"
# Plain decimal text, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Calendar dates are accepted only in this exact shape.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The names the per-year extract files carry; copies like "x (1).csv" match.
EXTRACT_FILE_PATTERN = r"^movies_data_.*\.csv$"

# Spellings accepted for booleans, after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """Text of a whole number (``"12"``, ``"-3"``, ``"12.0"``) as bigint.

    Any other text, and values beyond 64 bits, give NULL.
    """
    c = _col(c)
    digits = F.regexp_replace(c, r"\.0\z", "")
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("bigint"))


def decimal_float(c: Column | str) -> Column:
    """Decimal text as the nearest float; other text (``nan``, words) is NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("float"))


def parse_flag(c: Column | str) -> Column:
    """Boolean text: true/t/yes/y/1 and false/f/no/n/0, any case, outer spaces ignored."""
    t = F.lower(F.trim(_col(c)))
    return (F.when(t.isin(TRUE_WORDS), F.lit(True))
            .when(t.isin(FALSE_WORDS), F.lit(False)))


def parse_list_text(c: Column | str) -> Column:
    """List text such as ``['A', "B's"]`` as an array of its elements.

    ``[]`` gives an empty array; text that is not a list (``nan``, ``[None]``) or goes
    on after it gives NULL.  Both quote styles, commas and apostrophes inside an element
    survive intact.
    """
    c = _col(c)
    # The parser ignores what follows a value, so the list stands before a mark that no text
    # can foresee: it is the second element only if nothing but the list comes first.
    mark = F.xxhash64(c).cast("string")
    outer = F.from_json(F.concat(F.lit("["), c, F.lit(',["'), mark, F.lit('"]]')),
                        "array<array<string>>", {"allowSingleQuotes": "true"})
    return F.when(F.get(F.get(outer, F.lit(1)), F.lit(0)) == mark, F.get(outer, F.lit(0)))


def strict_date(c: Column | str) -> Column:
    """A valid ``yyyy-MM-dd`` calendar date, else NULL (``1987``, ``2021-02-30``)."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def clean_text(c: Column | str) -> Column:
    """Remove outer U+0020 spaces (tabs stay), then lower-case."""
    return F.lower(F.trim(_col(c)))


def month_name(c: Column | str) -> Column:
    """Full English month name of a date (``September``)."""
    return F.date_format(_col(c), "MMMM")


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``)."""
    return F.round(_col(c), scale)


def profit_percentage(revenue: Column | str, budget: Column | str) -> Column:
    """Row return on budget in percent, two decimals; 0.0 when unknown.

    Defined only for a positive budget and a known revenue; a film with a zero,
    negative or unknown budget, or an unknown revenue, reports 0.0.
    """
    r, b = _col(revenue), _col(budget)
    pct = F.try_subtract(r, b) / b * 100
    return F.coalesce(F.when((b > 0) & r.isNotNull(), round_half_up(pct, 2)),
                      F.lit(0.0))


def pooled_return(total_gain: Column | str, total_cost: Column | str) -> Column:
    """``(gain - cost) / cost * 100`` over pooled sums; NULL when cost is 0 or NULL."""
    g, c = _col(total_gain), _col(total_cost)
    return F.try_divide(F.try_subtract(g, c), F.when(c != 0, c)) * 100


def list_names(c: Column | str, field: str = "name") -> Column:
    """Take ``field`` from each object of a JSON list, in order; NULL list gives []."""
    c = _col(c)
    return F.coalesce(F.transform(c, lambda x: x.getField(field)),
                      F.array().cast("array<string>"))


def is_json_object(c: Column | str) -> Column:
    """True when the text is one JSON object (no array, scalar or truncation, nothing after it)."""
    c = _col(c)
    # As in parse_list_text: the mark is the second element only if the object stands alone.
    mark = F.xxhash64(c).cast("string")
    second = F.get_json_object(F.concat(F.lit("["), c, F.lit(","), mark, F.lit("]")), "$[1]")
    return F.json_object_keys(c).isNotNull() & F.coalesce(second == mark, F.lit(False))


def file_base_name(c: Column | str) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(_col(c), r"[^/]*$", 0)


def extract_fetch_year(c: Column | str) -> Column:
    """The four digits after ``movies_data_`` in a file name, as int; NULL when absent."""
    y = F.regexp_extract(_col(c), r"movies_data_([0-9]{4})", 1)
    return F.when(y != "", y.cast("int"))
