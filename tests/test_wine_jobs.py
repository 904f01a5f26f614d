"""Wine jobs without reference SQL, against pandas on clean and odd tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from ratewise.operators import profile
from ratewise.plans import wine
from ratewise.plans.wine import MEASURES


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def raw(tables):
    return pd.read_parquet(f"{tables}/wine_samples.parquet")


def valid(tables):
    rows = raw(tables).drop_duplicates("x")
    return rows[rows["quality"].between(3, 8)].dropna(subset=MEASURES)


def plain(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def test_features_keep_order_gaps_and_repeats(spark, tables):
    got = sorted(((r.x, r.label, [plain(v) for v in r.features]) for r in wine.assemble_features(spark, tables).collect()), key=str)
    source = spark.read.parquet(f"{tables}/wine_samples.parquet").collect()
    assert got == sorted(((r.x, float(r.quality), [plain(r[m]) for m in MEASURES]) for r in source), key=str)


def test_structure_names_types_and_first_values(spark, tables):
    got = wine.structure_profile(spark, tables).orderBy("position").collect()
    source = spark.read.parquet(f"{tables}/wine_samples.parquet")
    assert [(r.position, r.name, r.data_type) for r in got] == [(i, *t) for i, t in enumerate(source.dtypes, 1)]
    assert {r.n_rows for r in got} == {source.count()}
    first = source.orderBy("x").limit(5).collect()
    for r in got:
        want = ["NA" if f[r.name] is None else str(f[r.name]).replace("nan", "NaN") for f in first]
        assert len(r.first_values) == 5 and (r.name != "x" or r.first_values == want)
        if first[0].x != first[1].x and r.name == "alcohol":
            assert r.first_values[0] == want[0]


def test_cross_tabulation_has_zero_cells_and_no_missing_values(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 1), ("a", None)], "p string, q int")
    got = {(r.p, r.q): r.n for r in profile.cross_tabulate(rows, "p", "q").collect()}
    assert got == {("a", 1): 2, ("a", 2): 0, ("b", 1): 0, ("b", 2): 1}


def two_sided(t, freedom):
    """Chance of a Student value beyond ``t``, by summing the density."""
    angle = np.linspace(math.atan(abs(t) / math.sqrt(freedom)), math.pi / 2, 200_001)
    density = np.cos(angle) ** (freedom - 1)
    whole = math.sqrt(math.pi) * math.exp(math.lgamma(freedom / 2) - math.lgamma((freedom + 1) / 2))
    return 2 * float(((density[1:] + density[:-1]) / 2 * np.diff(angle)).sum()) / whole


def test_insignificant_correlations_are_blank(spark, tables):
    rows = raw(tables).drop_duplicates("x")
    columns = [*MEASURES, "quality"]
    got = wine.significant_correlations(spark, tables).collect()
    assert len(got) == 66 and all(r.pos_a > r.pos_b and columns[r.pos_a - 1] == r.col_a for r in got)
    for r in got:
        pair = rows[[r.col_a, r.col_b]].dropna()
        rho = pair.rank().corr().iloc[0, 1]
        assert r.rho == pytest.approx(rho)
        assert r.p == pytest.approx(two_sided(rho * math.sqrt((len(pair) - 2) / (1 - rho**2)), len(pair) - 2), abs=1e-6)
        assert r.rho_shown == (r.rho if r.p <= 0.05 else None)
    assert {r.rho_shown is None for r in got} == {True, False}


def test_holdout_keeps_seen_values_only(spark, tables):
    rows = valid(tables).set_index("x")
    sides = wine.holdout_drop_unseen(spark, tables).toPandas()
    assert not sides["x"].duplicated().any() and (rows.loc[sides["x"], "quality"].to_numpy() == sides["quality"]).all()
    train = rows.loc[sides.loc[sides["side"] == "training", "x"]]
    rest = rows.drop(train.index)
    seen = np.logical_and.reduce([rest[c].isin(train[c]) for c in ("alcohol", "volatile_acidity", "sulphates")])
    assert set(rest.index[seen]) == set(sides.loc[sides["side"] == "holdout", "x"])
    cuts = np.unique(np.quantile(rows["quality"], [0, 0.25, 0.5, 0.75, 1], method="linear"))
    stratum = lambda q: np.maximum(np.searchsorted(cuts, q, "left"), 1)
    drawn, whole = (pd.Series(stratum(d["quality"])).value_counts() for d in (train, rows))
    assert {s: math.ceil(n / 2) for s, n in whole.items()} == drawn.to_dict()
