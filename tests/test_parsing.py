"""Column expressions on small made-up values, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from starhouse.functions.parsing import date_status, parse_id, parse_order_date, parse_price, sales_amount


def _one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_id(spark):
    values = ["123", "00123", " 123", "123 ", "+7", "-5", "", None, "x", "12.0", "1e9", "1O1",
              "9223372036854775807", "9223372036854775808", "1 2", "\t42\n", "-0", "\x0142", "42\x7f", "1."]
    want = [123, 123, 123, 123, 7, -5, None, None, None, None, None, None,
            9223372036854775807, None, None, 42, 0, None, None, None]
    assert _one_col(spark, values, parse_id) == want


def test_parse_price(spark):
    values = ["129.99$", "45$", " 12.50 $", "$20", "$", "", None, "NaN$", "Infinity$",
              "1,299.00$", "12.5.0$", "free$", "4.6$ extra $", "-3$", "7", " 6.00 $", "-$", "12.$"]
    want = [129.99, 45.0, 12.5, None, None, None, None, None, None,
            None, None, None, 4.6, -3.0, None, 6.0, None, None]
    assert _one_col(spark, values, parse_price) == want


def test_order_dates(spark):
    values = ["04/20/19 08:46", "4/7/19 22:30", "01/06/20", "04/19/2019 12:00", "02/30/19 12:00",
              "04/19/95 12:00", "13/02/19", "02/29/19", "02/29/96", "2019-04-07", "7/4/9", "",
              None, " 4/7/19", "4/7/19\n", "00/11/20 14:00", "12/31/46", "01/01/47"]
    status = ["ok", "ok", "ok", "bad_date_format", "bad_calendar_date", "year_out_of_range",
              "bad_calendar_date", "bad_calendar_date", "year_out_of_range", "bad_date_format",
              "bad_date_format", "bad_date_format", "bad_date_format", "bad_date_format",
              "bad_date_format", "bad_calendar_date", "ok", "year_out_of_range"]
    assert _one_col(spark, values, date_status) == status
    dates = _one_col(spark, values[:3], parse_order_date)
    assert dates == [dt.date(2019, 4, 20), dt.date(2019, 4, 7), dt.date(2020, 1, 6)]


def test_sales_truncates_toward_zero(spark):
    df = spark.createDataFrame([(25, 4.6), (2, 799.99), (-3, 2.5), (-1, 5.5), (0, 9.99), (3, 11.95)],
                               "q int, p double")
    got = [r[0] for r in df.select(sales_amount("q", "p")).collect()]
    assert got == [114, 1599, -7, -5, 0, 35]
