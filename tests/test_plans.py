"""Physical plan checks: no Python evaluation in ingest, broadcast lookups, pruned scans."""

import re

import pytest

from flightlog.operators import area, corrections, ingest, models, ranges
from flightlog.operators.ingest import parse_log
from flightlog.plans import analytics, streams
from flightlog.plans import observations as obs_jobs
from flightlog.sources import tables


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_runs_in_the_jvm_with_broadcast_lookups(spark, small):
    plan = plan_of(obs_jobs.filter_observatory(spark, small))  # the plan behind the written table
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = plan_of(obs_jobs.count_by_observatory(spark, small))
    assert "ReadSchema: struct<line:string>" in plan


def test_counts_aggregate_map_side(spark, small):
    plan = plan_of(obs_jobs.count_by_observatory(spark, small))
    assert "partial_count" in plan


def test_parsing_is_compiled_and_extracts_no_regular_expression_groups(spark, small):
    plan = plan_of(parse_log(tables.balloon_log(spark, small)))
    assert re.search(r"\*\s?\(\d+\) Generate inline", plan) and "regexp_extract" not in plan


def test_a_record_is_cut_into_its_fields_once(spark, small):
    plan = plan_of(parse_log(tables.balloon_log(spark, small)).select("ts", "x", "y", "t_int", "observatory")).split("Initial Plan")[0]
    assert "split_part" not in plan and len(re.findall(r"split\(_record#\d+, \\\|, -1\) AS", plan)) == 1


def test_tables_are_written_from_one_parse_that_keeps_the_text_of_rejected_lines_only(spark, small, tmp_path, monkeypatch):
    stored = []
    store = ingest.store
    monkeypatch.setattr(ingest, "store", lambda *args: stored.append(store(*args)) or stored[-1])
    ingest.write_tables(tables.balloon_log(spark, small), tables.observatories(spark, small), str(tmp_path))
    assert len(stored) == 1
    assert stored[0].where("(line is not null) <> rejected or (reasons is not null) <> rejected").count() == 0
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == stored[0].where("rejected").count() > 0


def test_impossible_legs_are_found_once(spark, small):
    assert "Window" not in plan_of(obs_jobs.speed_outliers(spark, small))


def test_stored_readings_are_compressed_fast(spark, small):
    files = models.stored_readings(obs_jobs._resolved(spark, small)).inputFiles()
    assert files and all(f.endswith(".snappy.parquet") for f in files)


def test_the_legacy_report_extracts_no_regular_expression_groups(spark, small):
    assert "regexp_extract" not in plan_of(obs_jobs.observatory_report_compat(spark, small))


def test_a_time_profile_is_computed_once_for_all_its_uses(spark, small):
    readings = models.training_rows(models.stored_readings(obs_jobs._resolved(spark, small)))
    profile = models.fit_time_profile(readings)
    assert all("Scan parquet" not in plan_of(profile[part]) for part in ("hour", "day", "flight"))


def test_learned_models_parse_the_log_once(spark, small):
    for job in (analytics.learned_temperature_imputation, analytics.imputation_holdout_rmse, analytics.temperature_anomaly_model):
        assert "Generate inline" not in plan_of(job(spark, small)), job.__name__


def test_streamed_counts_keep_no_state_by_line(spark, small, tmp_path):
    assert streams.stream_observatory_counts(spark, small, str(tmp_path)).count() > 0
    assert not (tmp_path / "_checkpoint" / "state").exists()


def test_units_are_inferred_from_one_parse(spark, small):
    assert "Generate inline" not in plan_of(obs_jobs.infer_observatory_units(spark, small))


@pytest.mark.parametrize("module, step, job", [
    (area, "publish_by_area", obs_jobs.observations_by_area),
    (ranges, "summarize_days", obs_jobs.date_range_figures),
    (corrections, "publish", obs_jobs.restate_corrected_units),
    (corrections, "publish", obs_jobs.withdraw_faulty_batches),
])
def test_publishing_reads_lines_that_are_parsed_already(spark, small, monkeypatch, module, step, job):
    plans = []
    publish = getattr(module, step)
    monkeypatch.setattr(module, step, lambda rows, *rest: plans.append(plan_of(rows)) or publish(rows, *rest))
    assert job(spark, small).count() > 0
    assert len(plans) == 1 and "Generate inline" not in plans[0]
