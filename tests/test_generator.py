"""Generated logs: shares, order, ranges and reproducibility."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightlog.operators import ingest
from flightlog.plans import observations
from flightlog.sources import tables


def near(count, n, share):
    return abs(count - n * share) <= 4 * math.sqrt(n * share * (1 - share)) + 1


@pytest.mark.parametrize("lines, invalid, disorder", [(None, 0.05, 0.05), (3000, 0.6, 0.8), (500, 0.0, 1.0), (40, 1.0, 0.5)])
def test_generated_log_keeps_its_promises(spark, small, tmp_path, lines, invalid, disorder):
    real = ingest.resolve_observations(tables.balloon_log(spark, small), tables.observatories(spark, small))
    made = observations.generate_test_log(spark, small, lines, 3, invalid, disorder, str(tmp_path / "log")).orderBy("line_no").collect()
    n = lines or tables.balloon_log(spark, small).count()
    assert [r.line_no for r in made] == list(range(1, n + 1))
    assert Counter(r.value for r in spark.read.text(str(tmp_path / "log")).collect()) == Counter(r.line for r in made)

    log = spark.createDataFrame([("b", *r) for r in made], "batch_id string, line_no bigint, line string")
    kept = ingest.resolve_observations(log, tables.observatories(spark, small)).orderBy("line_no")
    valid = kept.where("not repaired").collect()
    assert near(n - len(valid), n, invalid)
    if 100 < n * invalid < n:
        assert len(valid) < kept.count() < n  # some to repair, some to reject
    newest, late = valid[0].ts, 0
    for r in valid:
        late += r.ts < newest
        newest = max(newest, r.ts)
    assert near(late, len(valid), disorder)

    codes = {r.observatory: r["count"] for r in real.groupBy("observatory").count().collect()}
    got = Counter(r.observatory for r in valid)
    assert set(got) <= set(codes)
    assert all(near(got[c], len(valid), k / sum(codes.values())) for c, k in codes.items())
    for column in ("temperature_c", "x_km", "y_km"):
        low, high = real.agg(F.min(column), F.max(column)).first()
        assert all(low <= r[column] <= high for r in valid)


def test_same_arguments_give_the_same_log(spark, small):
    real = ingest.resolve_observations(tables.balloon_log(spark, small), tables.observatories(spark, small))
    first = observations.generate_test_log(spark, small, 700).collect()
    again = observations.generator.generate_log(real.repartition(5, "ts"), 700).collect()
    assert sorted(first) == sorted(again)
    assert sorted(first) != sorted(observations.generate_test_log(spark, small, 700, seed=1).collect())
    assert observations.generator.generate_log(real.limit(0), 0).count() == 0
    with pytest.raises(ValueError):
        observations.generator.generate_log(real.limit(0), 5)
