import datetime as dt
import random
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from spendframe.functions.text import (
    display_merchant,
    merchant_candidate,
    money_text,
    normalize_note,
    tokenize_norm,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("note,expected", [
    ("lunch at the cafe", ["lunch", "cafe"]),
    ("", []),
    ("Coffee coffee", ["coffee", "coffee"]),
    ("за продукти в АТБ", ["продукти", "атб"]),
])
def test_tokens_keep_order_and_repeats(spark, note, expected):
    assert one(spark, lambda c: tokenize_norm(normalize_note(c)), note) == expected


@pytest.mark.parametrize("note,expected", [
    ("  17.03.2026 Lidl 12,50 EUR ", "lidl"),
    ("2026-03-17 coffee @ Starbucks!!", "coffee starbucks"),
    ("12eur taxi", "eur taxi"),
    ("McDonald’s burger", "mcdonald's burger".replace("'", " ").replace("  ", " ")),
    ("Кава з молоком 45₴", "кава з молоком"),
    ("h&m e-bike +1", "h&m e-bike +"),
])
def test_normalize(spark, note, expected):
    assert one(spark, normalize_note, note) == expected


def test_normalize_is_idempotent(spark, sf001):
    from spendframe.sources.ledger import read_ledger
    rows = read_ledger(spark, sf001).select(normalize_note(F.col("note")).alias("n"))
    assert rows.where(normalize_note(F.col("n")) != F.col("n")).count() == 0


@pytest.mark.parametrize("note,category,expected", [
    ("h&m jacket", "Shopping", "H&M Jacket"),
    ("McDonald's", "Cafe", "Mcdonald S"),
    ("!!!", "Other", "Other"),
    ("", "Rent", "Rent"),
    ("7up and more", "Food", "7Up And"),
    ("  кава   зранку ", "Cafe", "Кава Зранку"),
])
def test_display_merchant(spark, note, category, expected):
    df = spark.createDataFrame([(note, category)], "note string, category string")
    assert df.select(display_merchant(F.col("note"), F.col("category"))).first()[0] == expected


@pytest.mark.parametrize("note,tx_type,expected", [
    ("coffee at Starbucks", "expense", "starbucks"),
    ("burger king whopper", "expense", "burger king"),
    ("weekly shop xyz", "expense", "weekly shop"),
    ("salary march", "income", "salary"),
    ("", "expense", ""),
])
def test_merchant_candidate(spark, note, tx_type, expected):
    df = spark.createDataFrame([(note, tx_type)], "note string, type string").withColumn("n", normalize_note(F.col("note")))
    got = df.select(merchant_candidate(F.col("n"), tokenize_norm(F.col("n")), F.col("type"))).first()[0]
    assert got == expected


def test_money_text(spark):
    df = spark.createDataFrame([(Decimal("1234.50"),), (Decimal("-2500.00"),), (Decimal("0.00"),)], "a decimal(18,2)")
    assert [r[0] for r in df.select(money_text(F.col("a"))).collect()] == ["1 234.50 EUR", "-2 500.00 EUR", "0.00 EUR"]


RECEIVED = dt.datetime(2026, 3, 20, 10, 0)


# ---------------------------------------------------------------------------
# History vote against a brute-force evaluation of the same rule
# ---------------------------------------------------------------------------

WORDS = ["lunch", "cafe", "lidl", "shop", "weekly", "h&m", "e-bike", "-", "&", "gym", "pass", "spar", "spare",
         "billa", "coffee", "bergquell", "кава", "run", "running", "shopping", "a", "the", "workshop", "bike",
         "wu", "hm", "x", "xy", "lunchbox", "cafeteria", "esso", "espresso"]


def brute_vote(notes, history, merchants):
    """Direct evaluation: compare every note with every past note of the same user and type."""
    out = {}
    for (user, tx_type, norm, tokens, last_key) in notes:
        mkey = last_key or " ".join(tokens[:2])
        first4 = tokens[:4]
        need = min(2, max(1, len(first4)))
        hits = Counter()
        newest = {}
        matched = 0
        for (hu, ht, hnorm, cat, date, rid) in history:
            if hu != user or ht != tx_type:
                continue
            ok = bool(mkey) and mkey in hnorm
            if not ok and first4:
                found = sum(1 for t in set(first4) if re.search(r"(?<!\w)" + re.escape(t) + r"(?!\w)" if re.match(r"^\w", t) and re.search(r"\w$", t) else r"\b" + re.escape(t) + r"\b", hnorm))
                ok = found >= need
            if ok:
                matched += 1
                hits[cat] += 1
                newest[cat] = max(newest.get(cat, (dt.date.min, -1)), (date, rid))
        if matched:
            best = max(hits, key=lambda c: (hits[c], newest[c], c))
            out[(user, tx_type, norm)] = (best, hits[best] / matched, matched)
    return out
