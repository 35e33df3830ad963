"""Built-in column expressions that read the dirty source text.

Everything here is a plain ``pyspark.sql.functions`` expression, so it runs
inside whole-stage code generation on the executors; no Python runs per row.
ANSI mode is on in recent Spark, so every conversion of untrusted text uses a
``try_`` form or is guarded by a pattern match first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.schema import DEFAULT_MAX_YEAR

# An id: optional sign and ASCII digits, white space allowed around it.
ID_PATTERN = r"^\s*([+-]?[0-9]+)\s*\z"
# A price: the text before the first '$', an optional sign, digits and an
# optional fractional part, white space allowed around it.
PRICE_PATTERN = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*\z"
# The date part of an order date: month/day/two-digit year.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id(text: Column | str) -> Column:
    """Id text as a long; NULL unless it is a signed integer that fits 64 bits.

    Leading zeros and surrounding white space are allowed, so ``' 00123'``
    reads 123, while ``''``, ``'x'``, ``'12.0'`` and ``'1e9'`` read NULL. Text
    that a number is written as needs no pattern match, which costs more than
    the conversion.
    """
    text = _col(text)
    number = text.try_cast("long")
    digits = F.regexp_extract(text, ID_PATTERN, 1)
    return F.when(number.cast("string") == text, number).when(digits != "", digits.try_cast("long"))


def parse_price(text: Column | str) -> Column:
    """Price text such as ``'129.99$'`` or ``' 12.50 $'`` as a double.

    NULL when there is no ``'$'``, nothing before it, or anything but a plain
    decimal number before it (``'$20'``, ``'1,299.00$'``, ``'NaN$'``). Text
    after the first ``'$'`` is ignored.
    """
    text = _col(text)
    number = F.regexp_extract(F.substring_index(text, "$", 1), PRICE_PATTERN, 1)
    value = number.try_cast("double")
    has_dollar = F.coalesce(F.instr(text, "$") > 0, F.lit(False))
    # A number too long for a double parses to infinity; that is no price.
    return F.when(has_dollar & (number != "") & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def order_date_part(text: Column | str) -> Column:
    """The order date text up to its first space; a time after it is ignored."""
    return F.substring_index(_col(text), " ", 1)


def _date_fields(part: Column) -> tuple[Column, Column, Column]:
    # Text with fewer parts never fails here, whichever way Spark orders or
    # shares the evaluation.
    month = F.substring_index(part, "/", 1).try_cast("int")
    day = F.substring_index(F.substring_index(part, "/", 2), "/", -1).try_cast("int")
    year = F.try_add(F.substring_index(part, "/", -1).try_cast("int"), F.lit(2000))
    return year, month, day


def _real_date(year: Column, month: Column, day: Column) -> Column:
    """Whether year/month/day is a Gregorian date, by integer arithmetic only."""
    leap = ((year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))).cast("int")
    month_days = (F.when(month == 2, F.lit(28) + leap)
                  .when(month.isin(4, 6, 9, 11), F.lit(30))
                  .otherwise(F.lit(31)))
    return month.between(1, 12) & (day >= 1) & (day <= month_days)


def parse_order_date(text: Column | str) -> Column:
    """Month/day/two-digit-year text (``'4/7/19'``, ``'04/20/19 08:46'``) as a date.

    The two digits are a year of this century. NULL when the date part does
    not match the pattern or names no real Gregorian date (``'02/30/19'``).
    """
    part = order_date_part(text)
    well_formed = F.coalesce(part.rlike(DATE_PATTERN), F.lit(False))
    year, month, day = _date_fields(part)
    return F.when(well_formed & _real_date(year, month, day), F.make_date(year, month, day))


def date_status(text: Column | str, max_year: int = DEFAULT_MAX_YEAR) -> Column:
    """Why an order date is unusable, or ``'ok'``.

    ``'bad_date_format'`` for NULL or a date part off the pattern,
    ``'bad_calendar_date'`` for an impossible date, ``'year_out_of_range'``
    for a year after ``max_year``.
    """
    part = order_date_part(text)
    well_formed = F.coalesce(part.rlike(DATE_PATTERN), F.lit(False))
    year, month, day = _date_fields(part)
    return (
        F.when(~well_formed, F.lit("bad_date_format"))
        .when(~_real_date(year, month, day), F.lit("bad_calendar_date"))
        .when(year > F.lit(max_year), F.lit("year_out_of_range"))
        .otherwise(F.lit("ok"))
    )


def with_order_date(df: DataFrame, column: str = "order_date", max_year: int = DEFAULT_MAX_YEAR,
                    status: str = "date_status", clean: str = "order_date_clean") -> DataFrame:
    """``df`` plus the date status and the clean date of ``column``.

    The same rules as ``date_status`` and ``parse_order_date``, computed in
    stages so that every piece is evaluated once per row: Spark keeps a
    projection separate when collapsing it would repeat a costly expression.
    """
    staged = df.withColumn("_date_part", order_date_part(column))
    staged = staged.withColumn("_well_formed", F.coalesce(F.col("_date_part").rlike(DATE_PATTERN), F.lit(False)))
    year, month, day = _date_fields(F.col("_date_part"))
    staged = staged.withColumns({"_y": F.when(F.col("_well_formed"), year),
                                 "_m": F.when(F.col("_well_formed"), month),
                                 "_d": F.when(F.col("_well_formed"), day)})
    y, m, d = F.col("_y"), F.col("_m"), F.col("_d")
    staged = staged.withColumn("_real", F.coalesce(_real_date(y, m, d), F.lit(False)))
    code = (F.when(~F.col("_well_formed"), F.lit("bad_date_format"))
            .when(~F.col("_real"), F.lit("bad_calendar_date"))
            .when(y > F.lit(max_year), F.lit("year_out_of_range"))
            .otherwise(F.lit("ok")))
    staged = staged.withColumn(status, code)
    staged = staged.withColumn(clean, F.when(F.col(status) == "ok", F.make_date(y, m, d)))
    return staged.drop("_date_part", "_well_formed", "_y", "_m", "_d", "_real")


def sales_amount(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price in binary double precision, truncated toward zero.

    Cents are dropped, never rounded: 25 x 4.6 gives 114 and -3 x 2.5 gives -7.
    """
    return (_col(quantity).cast("double") * _col(price)).try_cast("long")
