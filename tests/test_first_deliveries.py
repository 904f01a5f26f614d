"""The stateful stream over several runs, with resends in the same batch and in later ones. Lines are made up."""

import datetime as dt

from ratewise.streaming import first_deliveries as stream

SCHEMA = "line_id bigint, file_name string, received_at timestamp, value string"
DAYS = [
    [(1, "1::10::4::100"), (2, "1::10::4::100"), (3, "2::10::5::100"), (4, "bad")],
    [(5, "1::10::4::100"), (6, "1::10::3::100"), (7, "3::10::0.5::7")],
    [(8, "2::10::5::100"), (9, "3::10::0.5::8")],
]


def test_each_rating_lands_once_over_restarts(spark, tmp_path):
    source, out, progress = (str(tmp_path / n) for n in ("in", "out", "progress"))
    for day, lines in enumerate(DAYS, 1):
        rows = [(i, f"{day}.dat", dt.datetime(2008, 1, day, i), v) for i, v in lines]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream.run_available(spark, source, out, progress)  # every run starts from the recorded progress
    got = {tuple(r)[1:]: r.line_id for r in stream.first_deliveries(spark, out).collect()}
    assert stream.first_deliveries(spark, out).count() == len(got) == 5
    assert got.pop((1, 10, 4.0, 100)) in (1, 2)  # both came in the first batch
    assert got == {(2, 10, 5.0, 100): 3, (1, 10, 3.0, 100): 6, (3, 10, 0.5, 7): 7, (3, 10, 0.5, 8): 9}
