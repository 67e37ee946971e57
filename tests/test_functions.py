"""Display strings and custom tier laws."""

import pytest
from pyspark.sql import functions as F

from tractwise.functions import dollars, percent, tier_label
from tractwise.spec import TIER_LABELS


def test_dollars_and_percent(spark):
    df = spark.createDataFrame(
        [(19016.0, 14.29), (1234567.0, 5.9), (None, None), (0.0, 0.0), (250001.0, 100.0)], "income double, rate double"
    )
    got = df.select(F.expr(dollars("income")), F.expr(percent("rate"))).collect()
    assert [tuple(r) for r in got] == [
        ("$19,016", "14.29%"),
        ("$1,234,567", "5.90%"),
        (None, None),
        ("$0", "0.00%"),
        ("$250,001", "100.00%"),
    ]


@pytest.mark.parametrize(
    "cuts,labels",
    [
        ((25000, 50000, 100000), TIER_LABELS),
        ((30000,), ("low", "high")),
        ((10000, 20000, 40000, 80000, 160000), ("a", "b", "c", "d", "e", "f")),
    ],
)
def test_custom_tiers_never_go_backwards(spark, cuts, labels):
    medians = sorted({0, 2499, 250001, *[c - 1 for c in cuts], *cuts, *[c + 1 for c in cuts]})
    df = spark.createDataFrame([(m,) for m in medians], "m long")
    got = [r[0] for r in df.orderBy("m").select(F.expr(tier_label("m", cuts, labels))).collect()]
    ranks = [labels.index(g) for g in got]
    assert ranks == sorted(ranks)
    assert got[0] == labels[0] and got[-1] == labels[-1]
    null_tier = spark.createDataFrame([(None,)], "m long").select(F.expr(tier_label("m", cuts, labels))).first()[0]
    assert null_tier == labels[-1]
