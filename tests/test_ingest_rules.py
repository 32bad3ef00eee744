"""Parsing, rejection and repair rules on small logs built here.

All log lines below are invented for the tests.
"""

import pytest

from flightlog.functions import units
from flightlog.operators import compat, ingest, sessions
from flightlog.plans import observations

LOOKUP = [
    ("AU", "CELSIUS", "KM", "0,0"),
    ("US", "FARENHITE", "MILES", "0,0"),
    ("FR", "KELVIN", "METER", "0,0"),
    ("OTH", "KELVIN", "KM", "16,0"),
]

DIRTY = [
    "2021-06-01T13:00|3,4|20|AU",
    "2021-06-01T12:00|0,0|0|AU",
    "2021-06-01T14:00|6,8| |AU",
    "2021-06-01T15:00|9000,12000|283|FR",
    "2021-06-01T16:00|12,16|293|NZ",
    "2021-06-01T17:00|60000,80000|-5|FR",
    "2021-02-30T10:00|1,1|5|AU",
    "2021-06-01T18:00|-3,x|5|AU",
    "2021-06-01T19:00|1,1|5|",
    "2021-06-01T20:00|1,1",
    "2021-06-01T21:00|1,1|5|AU|extra",
    " | | |",
    '"2021-06-01T13:00|3,4|20|AU",',
]

# A flight worked out by hand: in km the balloon passes (0,0), (3,4), (3,16),
# (0,0), (16.09344,0), (0.004,0.003) and (16,12); in Celsius it reads 10, 15
# (repaired), 20, 10, 20, 9.85 and 29.85.
FLIGHT = [
    "2024-05-01T00:00|0,0|10|AU",
    "2024-05-01T01:00|3,4| |AU",
    "2024-05-01T02:00|3,16|20|AU",
    "2024-05-01T03:00|0,0|50|US",
    "2024-05-01T04:00|10,0|68|US",
    "2024-05-01T05:00|4,3|283|FR",
    "2024-05-01T06:00|16,12|303|OTH",
]


def log_of(spark, lines, quoted=False):
    rows = []
    for i, line in enumerate(lines, start=1):
        if quoted:
            line = f'"{line}",' + ("\r" if i < len(lines) else "")
        rows.append((1, i, line))
    return spark.createDataFrame(rows, "batch_id bigint, line_no int, line string")


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(LOOKUP, "observatory string, temp_unit string, dist_unit string, location string")


def test_dirty_lines_are_kept_rejected_or_blank(spark, lookup):
    parsed = ingest.parse_log(log_of(spark, DIRTY))
    blank = {r.line_no for r in parsed.where("blank").collect()}
    rejects = {r.line_no: r.reasons for r in ingest.quarantine(parsed).collect()}
    kept = ingest.observations(ingest.ingest(log_of(spark, DIRTY), lookup))
    assert blank == {12}
    assert rejects == {
        7: ["bad_timestamp"],
        8: ["bad_location"],
        9: ["missing_observatory"],
        10: ["field_count", "missing_observatory", "missing_temperature"],
        11: ["field_count"],
    }
    codes = {r.observatory: r["count"] for r in kept.groupBy("observatory").count().collect()}
    assert codes == {"AU": 4, "FR": 2, "NZ": 1}
    assert kept.count() + len(rejects) + len(blank) == len(DIRTY)


def test_fields_that_end_in_a_line_feed_are_invalid(spark, lookup):
    lines = ["2021-06-01T13:00\n|3,4|20|AU", "2021-06-01T13:00|3,4\n|20|AU", "2021-06-01T13:00|3,4|20\n|AU"]
    parsed = {r.line_no: r for r in ingest.parse_log(log_of(spark, lines)).collect()}
    assert [parsed[n].reasons for n in sorted(parsed)] == [["bad_timestamp"], ["bad_location"], ["missing_temperature"]]


def test_inner_join_keeps_every_lookup_row_of_a_code(spark, tmp_path):
    log_of(spark, ["2021-06-01T13:00|3,4|20|AU", "2021-06-01T13:00|3,4|20|ZZ"]).write.parquet(str(tmp_path / "balloon_log.parquet"))
    rows = [("AU", "Celsius", "km", "1,2"), (" au ", "Kelvin", "km", "3,4")]
    spark.createDataFrame(rows, "observatory string, temp_unit string, dist_unit string, location string").write.parquet(
        str(tmp_path / "observatories.parquet"))
    got = observations.join_stations_inner(spark, str(tmp_path)).collect()
    assert sorted((r.observatory, r.temp_unit, r.station_x) for r in got) == [("AU", "CELSIUS", 1), ("AU", "KELVIN", 3)]


def test_repairs_use_the_mean_of_readings_needing_none(spark, lookup):
    kept = {r.line_no: r for r in ingest.observations(ingest.ingest(log_of(spark, DIRTY), lookup)).collect()}
    assert kept[3].repaired and kept[3].temperature == pytest.approx(40 / 3)
    assert kept[6].repaired and kept[6].temperature == pytest.approx(283.0)
    assert not kept[2].repaired and kept[2].temperature == 0.0
    assert kept[4].x_km == pytest.approx(9.0) and kept[4].y_km == pytest.approx(12.0)
    assert kept[5].temperature_c == pytest.approx(19.85)
    mean = sum(r.temperature_c for r in kept.values()) / len(kept)
    assert mean == pytest.approx(13.269048, abs=1e-6)


def test_quoted_and_plain_lines_parse_alike(spark, lookup):
    plain = ingest.observations(ingest.ingest(log_of(spark, FLIGHT), lookup)).drop("line_no")
    quoted = ingest.observations(ingest.ingest(log_of(spark, FLIGHT, quoted=True), lookup)).drop("line_no")
    assert sorted(plain.collect()) == sorted(quoted.collect())


def test_legacy_figures_of_a_known_flight(spark, lookup):
    log = log_of(spark, FLIGHT, quoted=True)
    figures = {(r.statistic, r.observatory): r.value for r in compat.flight_statistics_compat(log, lookup).collect()}
    assert figures[("mean_temperature", None)] == pytest.approx((15 + 9.85 + 27 * 0.556 + 303) / 4)
    assert figures[("min_temperature", None)] == pytest.approx(9.85)
    assert figures[("max_temperature", None)] == pytest.approx(29.85)
    assert figures[("observations", "AU")] == 3.0 and figures[("observations", "FR")] == 1.0
    assert figures[("distance_travelled", None)] == pytest.approx(5 + 265**0.5 + 10 + 5 + 12)
    printed = {(r.statistic, r.observatory): r.value
               for r in compat.flight_statistics_printed(compat.flight_statistics_compat(log, lookup)).collect()}
    assert printed[("mean_temperature", None)] == 85 and printed[("min_temperature", None)] == 9
    assert printed[("distance_travelled", None)] == 48


def test_legacy_report_labels(spark, lookup):
    rows = {r.line_no: r for r in compat.observatory_report_compat(log_of(spark, FLIGHT), lookup).collect()}
    assert rows[2].temperature_label == "15.0 CELSIUS"
    assert rows[5].distance_label == "6.0 MILES"
    assert rows[6].temperature_label == "283.0 KELVIN" and rows[6].distance_label == "5000.0 METER"
    assert rows[1].ts_text == "2024-05-01T00:00:00.000"


def test_both_tables_hold_every_line_but_blank_ones(spark, lookup, tmp_path):
    ingest.write_tables(log_of(spark, DIRTY), lookup, str(tmp_path))
    kept, rejects = (spark.read.parquet(str(tmp_path / t)) for t in ("observations", "quarantine"))
    assert (kept.count(), rejects.count()) == (7, 5)
    assert kept.columns == ingest.OBSERVATION_COLUMNS


def test_lookup_of_any_size_gives_the_same_units(spark, lookup):
    log = log_of(spark, DIRTY)
    small, large = (ingest.attach_units(ingest.kept_lines(ingest.parse_log(log)), ingest.PreparedLookup(lookup, n)) for n in (100, 2))
    assert sorted(small.collect(), key=str) == sorted(large.collect(), key=str)


@pytest.mark.parametrize("word", ["METRES", "mile", "Farenhite", " KM"])
def test_unlisted_unit_words_are_errors(word):
    with pytest.raises(ValueError):
        units.parse_temp_unit(word)
    with pytest.raises(ValueError):
        units.parse_dist_unit(word)
