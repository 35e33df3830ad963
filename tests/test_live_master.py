"""The live-master load against a one-line-at-a-time simulation in plain Python."""

import datetime as dt
import math
import re

from starhouse import schema as S
from starhouse.operators.cleanse import master_as_of
from starhouse.operators.lines import classify_lines
from starhouse.warehouse import Warehouse
from tests.fixture_tables import MASTER_ROWS, T0, TXN_ROWS, feed_df, feed_rows, master_df


def hours(h):
    return T0 + dt.timedelta(hours=h)


# Made-up master changes: 999 listed after seq 11 landed, 102 re-listed
# (ignored: already listed), 107 listed twice (the first listing wins).
CHANGES = [
    (8, "999", "Widget", "10$", 6, "Nova", 1, "Tech Haven", hours(11.5)),
    (9, "102", "Cable XL", "9$", 2, "Voltix", 1, "Tech Haven", hours(2.5)),
    (10, "107", "Hub", "20$", 7, "Hubco", 3, "Corner Shop", hours(3.5)),
    (11, "0107", "Hub v2", "25$", 7, "Hubco", 3, "Corner Shop", hours(4.5)),
]
EXTRA_LINES = [
    (15, "12", "05/06/19 10:00", "999", "14", "Eve", "Female", 2),   # after the listing: accepted
    (16, "13", "05/06/19 10:00", "107", "14", "Eve", "Female", 1),   # 20 from the first listing
    (17, "10", "05/05/19 11:00", "999", "10", "Ada", "Female", 1),   # order 10 again, now listed
]
LINES = TXN_ROWS + EXTRA_LINES


def read_id(text):
    m = re.fullmatch(r"\s*([+-]?[0-9]+)\s*", text or "")
    return int(m.group(1)) if m and -2**63 <= int(m.group(1)) < 2**63 else None


def read_price(text):
    if text is None or "$" not in text:
        return None
    m = re.fullmatch(r"\s*([+-]?[0-9]+(\.[0-9]+)?)\s*", text.split("$", 1)[0])
    return float(m.group(1)) if m else None


def read_date(text, max_year=2046):
    part = (text or "").split(" ", 1)[0]
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", part):
        return "bad_date_format", None
    m, d, y = (int(x) for x in part.split("/"))
    try:
        date = dt.date(2000 + y, m, d)
    except ValueError:
        return "bad_calendar_date", None
    return ("year_out_of_range", None) if date.year > max_year else ("ok", date)


def simulate():
    masters = [(*r, None) for r in MASTER_ROWS] + CHANGES
    tables = {t: {} for t in ("fact", "product", "supplier", "customer", "store", "time", "quarantine")}
    for seq, oid, odate, pid, cid, cname, gender, qty in sorted(LINES):
        landed = hours(seq)
        o, p, c = read_id(oid), read_id(pid), read_id(cid)
        status, date = read_date(odate)
        visible = [m for m in masters if read_id(m[1]) == p and (m[8] is None or m[8] <= landed)]
        row = min(visible, default=None)
        price = read_price(row[3]) if row else None
        reason = ("bad_id" if None in (o, p, c) else status if status != "ok" else
                  "no_master" if row is None else "bad_price" if price is None else None)
        if reason:
            tables["quarantine"].setdefault((oid, odate, pid, cid, cname, gender, qty), (seq, reason))
            continue
        sales = math.trunc((qty or 0) * price)
        sup, store = row[4] or 0, row[6] or 0
        tables["fact"].setdefault(o, (date, p, c, sup, store, sales))
        tables["product"].setdefault(p, row[2])
        tables["supplier"].setdefault(sup, row[5])
        tables["customer"].setdefault(c, (cname, gender))
        tables["store"].setdefault(store, row[7])
        tables["time"].setdefault(date, True)
    return tables


def test_live_master_load_matches_simulation(spark, tmp_dir):
    changes = spark.createDataFrame(CHANGES, S.MASTER_CHANGES)
    wh = Warehouse(spark, tmp_dir).create()
    wh.load(classify_lines(feed_df(spark, LINES), master_as_of(master_df(spark), changes), as_of="landed_at"))
    want = simulate()
    fact = {r.OrderID: (r.OrderDate, r.ProductID, r.CustomerID, r.SupplierID, r.StoreID, r.Sales)
            for r in wh.read(S.FACT_TABLE).collect()}
    assert fact == want["fact"]
    assert fact[12][5] == 20 and fact[13][5] == 20 and fact[10][1] == 999
    assert {r.ProductID: r.ProductName for r in wh.read("PRODUCT_DIM").collect()} == want["product"]
    assert {r.SupplierID: r.SupplierName for r in wh.read("SUPPLIER_DIM").collect()} == want["supplier"]
    assert {r.CustomerID: (r.CustomerName, r.Gender) for r in wh.read("CUSTOMER_DIM").collect()} == want["customer"]
    assert {r.StoreID: r.StoreName for r in wh.read("STORE_DIM").collect()} == want["store"]
    assert {r.Date_ for r in wh.read("TIME_DIM").collect()} == set(want["time"])
    quarantine = {tuple(r[c] for c in S.LINE_COLUMNS): (r.seq, r.reject_reason)
                  for r in wh.read(S.QUARANTINE_TABLE).collect()}
    assert quarantine == want["quarantine"]
    assert feed_rows(LINES)[0][-1] == hours(1)
