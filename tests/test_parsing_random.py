"""Parsing expressions against plain-Python readers on generated text."""

import random


from starhouse.functions.parsing import date_status, parse_id, parse_order_date, parse_price
from tests.test_live_master import read_date, read_id, read_price

PIECES = ["0", "1", "7", "9", "00", "12", "31", "29", "02", "13", "99", "2019", " ", "  ", "+", "-",
          ".", ",", "$", "/", "x", "NaN", "e", "\t", ":"]


def _generate(rng, n):
    out = []
    for _ in range(n):
        shape = rng.random()
        if shape < 0.3:
            text = f"{rng.randint(0, 14)}/{rng.randint(0, 33)}/{rng.randint(0, 99):02d}"
            if rng.random() < 0.5:
                text += " 10:30"
        elif shape < 0.5:
            text = f"{rng.choice(['', ' ', '-', '+'])}{rng.randint(0, 10**6)}{rng.choice(['', '.5', '.25'])}" \
                   f"{rng.choice(['$', ' $', '', '$x'])}"
        else:
            text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 6)))
        out.append(text)
    return out + [None]


def test_parsers_match_python_readers(spark):
    texts = _generate(random.Random(11), 3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_id("t").alias("id"), parse_price("t").alias("price"),
                     date_status("t").alias("status"), parse_order_date("t").alias("date")).collect()
    for r in rows:
        assert r.id == read_id(r.t), r.t
        assert r.price == read_price(r.t), r.t
        status, date = read_date(r.t)
        assert r.status == status, r.t
        assert (r.date if status == "ok" else None) == date, r.t
