"""The rows that the hold-out gives back, against plain Python."""

import math
import os
from collections import Counter

import pytest

from ratewise.plans import ratings
from tests.conftest import data_root


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_returned_rows_and_holdout_make_up_the_candidates(spark, tables):
    folder = os.path.join(data_root(), tables)
    got = Counter(map(_key, ratings.anti_join_natural(spark, folder).collect()))
    rows = [_key(r) for r in ratings.ratings_table(spark, folder).select("user_id", "movie_id", "rating", "epoch_s").collect()]
    chosen = [r for r in rows if (r[0] + 7 * r[1]) % 10 == 0]
    others = [r for r in rows if (r[0] + 7 * r[1]) % 10]
    users, movies = {r[0] for r in others}, {r[1] for r in others}
    assert got == Counter(r for r in chosen if r[0] not in users or r[1] not in movies)
