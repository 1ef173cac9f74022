"""Shopping reports and the comparison of watermark delays against plain versions."""

import os

import duckdb
import pytest

from tidewater.plans import shopping

DAY = 86_400
ACTIONS = "userId long, itemId string, behavior string, timestamp long"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_purchases_settle_the_day_before_them(spark):
    """Made-up carts around the limits: a purchase at once, after exactly a day, and a second later."""
    base = 20 * DAY - 5
    actions = [(1, "a", "cart", base), (1, "a", "buy", base), (2, "a", "cart", base), (2, "a", "buy", base + DAY), (3, "a", "cart", base),
               (3, "a", "buy", base + DAY + 1), (4, "a", "cart", base), (4, "a", "buy", base - 1), (4, "A", "buy", base), (5, "a", "cart", base),
               (5, "a", "cart", base), (6, None, "cart", base), (7, "a", "cart", base + 2), (8, "x", "pv", base + DAY + 2), (9, "a", "cart", -7), (9, "a", "buy", 7)]
    left = shopping.left_in_cart(spark.createDataFrame(actions, ACTIONS))
    assert rows(left) == [(3, "a", base), (4, "a", base), (5, "a", base)]
    assert shopping.left_in_cart(spark.createDataFrame([], ACTIONS)).count() == 0
