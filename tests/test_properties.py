"""Properties checked over many generated values or whole tables."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tripkit.functions.columns import growth_pct
from tripkit.plans import core, jobs
from tripkit.streaming import source


def test_growth_pct_equals_exact_decimal_rounding(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(5000):
        prev = rng.choice([rng.randint(1, 10**6), rng.randint(1, 10**12), rng.randint(-10**4, 10**4)])
        curr = rng.randint(-10**12, 10**12) if rng.random() < 0.5 else prev + rng.randint(-10**3, 10**3)
        pairs.append((Decimal(curr) / 100, Decimal(prev) / 100))
    df = spark.createDataFrame(pairs, "c decimal(28,2), p decimal(28,2)")
    got = df.select("c", "p", growth_pct("c", "p").alias("g")).collect()
    for r in got:
        if r.p <= 0:
            assert r.g is None
        else:
            # Python's Decimal keeps 28 significant digits, enough for these values.
            expected = ((r.c - r.p) * 100 / r.p).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert r.g == expected, (r.c, r.p, r.g, expected)


def test_monthly_revenue_totals_equal_fact_rows(spark, sf001):
    m = jobs.Models(spark, sf001)
    facts = m.facts
    monthly = core.monthly_zone_revenue(facts)
    assert monthly.agg(F.sum("total_trips")).first()[0] == facts.count()
    total = facts.agg(F.sum("total_amount")).first()[0]
    assert monthly.agg(F.sum("total_revenue")).first()[0] == total


def test_decode_plan_has_no_python(spark, sf001):
    from tripkit.sources.tables import read_messages

    decoded = source.decode_messages(read_messages(spark, sf001))
    plan = decoded._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan


def _null_first_key(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def test_dedup_equals_brute_force_on_random_tables(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tripkit.operators.dedup import keep_one_per_key

    small_int = st.one_of(st.none(), st.integers(min_value=0, max_value=2))
    value = st.one_of(st.none(), st.floats(min_value=-5, max_value=5, allow_nan=False).map(lambda x: round(x, 1)))
    text = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "b "]))
    rows_strategy = st.lists(st.tuples(small_int, small_int, value, text), min_size=0, max_size=25)

    @settings(max_examples=15, deadline=None)
    @given(rows_strategy)
    def check(rows):
        df = spark.createDataFrame(rows, "k1 int, k2 int, v double, s string").repartition(3)
        got = sorted((tuple(r) for r in keep_one_per_key(df, ["k1", "k2"]).collect()), key=_null_first_key)
        best = {}
        for r in rows:
            key, rest = r[:2], r[2:]
            if key not in best or _null_first_key(rest) < _null_first_key(best[key]):
                best[key] = rest
        expected = sorted((k + rest for k, rest in best.items()), key=_null_first_key)
        assert [tuple(-0.0 if x == 0 and isinstance(x, float) else x for x in r) for r in got] == \
               [tuple(-0.0 if x == 0 and isinstance(x, float) else x for x in r) for r in expected]

    check()
