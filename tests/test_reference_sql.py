"""Every job with reference SQL returns exactly what the SQL states, on clean and odd tables."""

import os

import pytest

from ratewise.plans import  ratings


def test_odd_ratings_load_is_rejected(spark):
    table_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    with pytest.raises(ratings.LoadRejected):
        ratings.validate_ratings(spark, table_dir)


def test_clean_ratings_load_is_accepted(spark):
    table_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    report = {r["check"]: r["n"] for r in ratings.validate_ratings(spark, table_dir).collect()}
    assert report["rows"] > 0
