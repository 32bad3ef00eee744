"""Rejected lines are won back, or stay in quarantine, by the rules for each field."""

from datetime import datetime

import pytest

from flightlog.plans import observations

# Made up for the test: batch 1 comes from Australia, batch 2 from a post without a code, batch 3 is not listed.
LINES = [
    (1, 1, "2021-06-01T10:00|0,0|10|AU"),
    (1, 5, "2021-06-01T10:10|100,50|20|AU"),
    (1, 9, "2021-06-01T12:10|100,50|30|AU"),
    (1, 2, "2021/06/01 10:04:59|7,8|11|AU"),  # other form of time
    (1, 3, "then|7,8|12|AU"),  # as near to line 1 as to line 5
    (1, 4, "2021-06-31T10:00|7,8|12|AU"),  # no such day
    (1, 6, "2021-06-01T10:05|x|13|AU"),  # half-way between two minutes
    (1, 6, "2021-06-01T10:05|x|13|AU"),
    (1, 7, "2021-06-01T09:00||14|"),  # before the track begins
    (1, 8, "2021-06-01T11:10|-1,2||FR"),  # hours between two minutes; no mean for the code
    (1, 10, "2021-06-01T10:00|1000,2000|-300|AU|more"),
    (1, 11, "never|nowhere|15|AU"),
    (2, 1, "2021-06-01T10:00|1,1|15|"),
    (2, 2, "never|1,1|15|AU"),  # its batch has no kept line
    (3, 1, "2021-06-01T10:00|1,1"),
    (3, 2, "|||"),
]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(LINES, "batch_id long, line_no int, line string").write.parquet(str(tmp_path / "balloon_log.parquet"))
    batches = [(b, code, f"f{b}", "plain", None, datetime(2021, 6, 2)) for b, code in ((1, " au "), (2, " "))]
    spark.createDataFrame(batches, "batch_id long, post_code string, file_name string, file_format string, resend_of long, received_at timestamp"
                          ).write.parquet(str(tmp_path / "relay_batches.parquet"))
    spark.createDataFrame([("AU", "celsius", "km", "0,0"), ("FR", "kelvin", "metres", "0,0")],
                          "observatory string, temp_unit string, dist_unit string, location string").write.parquet(str(tmp_path / "observatories.parquet"))
    return str(tmp_path)


def test_fields_are_filled(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    got = observations.recover_quarantined_lines(spark, folder, out)

    def at(hour, minute):
        return datetime(2021, 6, 1, hour, minute)

    want = [
        (1, 2, at(10, 4), "AU", 7.0, 8.0, 11.0, []),
        (1, 3, at(10, 0), "AU", 7.0, 8.0, 12.0, ["time"]),
        (1, 4, at(10, 10), "AU", 7.0, 8.0, 12.0, ["time"]),
        (1, 6, at(10, 5), "AU", 50.0, 25.0, 13.0, ["location"]),
        (1, 6, at(10, 5), "AU", 50.0, 25.0, 13.0, ["location"]),
        (1, 7, at(9, 0), "AU", 0.0, 0.0, 14.0, ["location", "observatory"]),
        (1, 8, at(11, 10), "FR", 100.0, 50.0, None, ["location", "temperature"]),
        (1, 10, at(10, 0), "AU", 1000.0, 2000.0, 20.0, ["temperature"]),
    ]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == want
    left = spark.read.parquet(f"{out}/quarantine")
    assert sorted((r.batch_id, r.line_no) for r in left.collect()) == [(1, 11), (2, 1), (2, 2), (3, 1)]
    table = spark.read.option("mergeSchema", "true").parquet(f"{out}/observations")
    assert {r["recovered"]: r["count"] for r in table.groupBy("recovered").count().collect()} == {"true": 8, "false": 3}


def test_nothing_kept_and_nothing_logged(spark, folder, tmp_path):
    import shutil

    for name, lines in (("bad", [(1, 1, "2021-06-01T10:00|x|1|AU")]), ("empty", [])):
        other = tmp_path / name
        for table in ("relay_batches", "observatories"):
            shutil.copytree(f"{folder}/{table}.parquet", other / f"{table}.parquet")
        spark.createDataFrame(lines, "batch_id long, line_no int, line string").write.parquet(str(other / "balloon_log.parquet"))
        assert observations.recover_quarantined_lines(spark, str(other)).count() == 0
