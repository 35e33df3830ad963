"""A small hand-built feed and master table with one row per interesting case.

All rows are made up for the tests. Expected results are stated next to the
tests that use them.
"""

from __future__ import annotations

import datetime as dt

from starhouse import schema as S

MASTER_ROWS = [
    # master_seq, product_id, product_name, product_price, supplier_id, supplier_name, store_id, store_name
    (1, "101", "Drone", "799.99$", 1, "DJI", 1, "Tech Haven"),
    (2, "102", "Cable", "4.6$", 2, "Voltix", 1, "Tech Haven"),       # 25 x 4.6 truncates to 114
    (3, "103", "Gimbal", "150$", 3, "DJI", 2, "Gadget Hub"),          # one name, two ids
    (4, "104", "Mouse", "11.95$", 2, "Clicko", 2, "Gadget Hub"),      # one id, two names
    (5, "0101", "Drone v2", "999$", 1, "DJI", 1, "Tech Haven"),       # later row of 101: ignored
    (6, "105", "Lamp", "$20", 4, "Lumo", 2, "Gadget Hub"),            # price unreadable
    (7, "106", "Stand", "5$", 5, "Idle", 3, "Corner Shop"),           # never sold
]

T0 = dt.datetime(2019, 4, 20, 9, 0, tzinfo=dt.timezone.utc)


def _landed(seq: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=seq)


TXN_ROWS = [
    # seq, order_id, order_date, product_id, customer_id, customer_name, gender, quantity
    (1, "1", "04/20/19 08:46", "101", "10", "Ada", "Female", 2),      # 1599, a Saturday
    (2, "2", "4/7/19 22:30", "102", "11", "Bo", "Male", 25),          # 114, a Sunday
    (3, "2", "4/7/19 22:30", "103", "11", "Bo", "Male", 1),           # second line of order 2
    (4, "3", "07/01/19 10:00", "103", "10", "Ada L.", "Female", 1),   # 150; name stays Ada
    (5, "4", "04/15/20 09:00", "101", "11", "Bo", "Male", 1),         # 799
    (6, "5", "01/06/20", "104", "12", "Cy", "Male", 3),               # 35, no time part
    (7, "6", "04/19/2019 12:00", "101", "10", "Ada", "Female", 1),    # bad_date_format
    (8, "7", "02/30/19 12:00", "102", "10", "Ada", "Female", 1),      # bad_calendar_date
    (9, "8", "04/19/95 12:00", "103", "13", "Di", "Female", 1),       # year_out_of_range
    (10, "9", "12/31/19 23:59", "101", "10", "Ada", "Female", None),  # quantity NULL: sales 0
    (11, "10", "05/05/19 11:00", "999", "10", "Ada", "Female", 1),    # no_master
    (12, "11", "05/05/19 11:00", "105", "10", "Ada", "Female", 1),    # bad_price
    (13, "x", "05/05/19 11:00", "101", "10", "Ada", "Female", 1),     # bad_id
    (14, "1", "04/20/19 08:46", "101", "10", "Ada", "Female", 2),     # redelivery of seq 1
]

# A replayed landing file stores seq 2 twice.
REPLAYED = [TXN_ROWS[1]]

EXPECTED_REASONS = {7: "bad_date_format", 8: "bad_calendar_date", 9: "year_out_of_range",
                    11: "no_master", 12: "bad_price", 13: "bad_id"}


def feed_rows(rows=None):
    rows = TXN_ROWS + REPLAYED if rows is None else rows
    return [(*r, _landed(r[0])) for r in rows]


def feed_df(spark, rows=None):
    return spark.createDataFrame(feed_rows(rows), S.TXN_FEED)


def master_df(spark, rows=None):
    return spark.createDataFrame(MASTER_ROWS if rows is None else rows, S.PRODUCT_MASTER)


def write_sources(spark, folder: str, feed_rows_=None, master_rows=None, change_rows=()):
    """Write the fixture as a folder of source tables, like the production layout."""
    feed_df(spark, feed_rows_).coalesce(1).write.parquet(f"{folder}/txn_feed.parquet")
    master_df(spark, master_rows).coalesce(1).write.parquet(f"{folder}/product_master.parquet")
    spark.createDataFrame(list(change_rows), S.MASTER_CHANGES).coalesce(1) \
        .write.parquet(f"{folder}/master_changes.parquet")
    return folder
