"""Physical plan shape of the product chain: what runs where, and how many exchanges."""

import re

import pytest

from ionospark.operators.prepare import SORT_TASKS
from ionospark.plans import observation_jobs as O
from ionospark.plans import products as P
from ionospark.tables import load


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> list[str]:
    found = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    return sorted(re.sub(r"#\d+", "", f).rsplit(",", 1)[0].strip() for f in found)


@pytest.mark.parametrize("all_columns", [False, True])
def test_level3_has_two_full_exchanges_and_hash_aggregation(spark, sf001, all_columns):
    plan = physical(P.level3(load(spark, sf001, "observations"), all_columns=all_columns))
    ex = exchanges(plan)
    assert "recording, cons, svid" in ex and "recording, minbin" in ex
    # the rest is the small per-recording parameter chain
    assert set(ex) <= {"recording, cons, svid", "recording, minbin", "recording, cons, svid, minbin",
                       "recording, freq_1, freq_2", "recording"}
    assert "SortAggregate" not in plan
    assert "BatchEvalPython" not in plan


def test_level2_adds_no_exchange_after_the_minute_clustering(spark, sf001):
    ex = exchanges(physical(P.level2(load(spark, sf001, "observations"))))
    assert ex.count("recording, minbin") == 1
    assert not any("secbin" in e or "prn" in e for e in ex)


@pytest.mark.parametrize("job", [O.s4, O.edge_gap_mask, O.dedupe_epochs, O.interpolate_nulls,
                                 O.sample_interval, O.regrid, O.highpass, O.cross_correlation])
def test_series_jobs_use_one_series_exchange(spark, sf001, job):
    plan = physical(job(spark, sf001))
    big = [e for e in exchanges(plan) if e == "recording, cons, svid"]
    assert len(big) == 1
    assert "BatchEvalPython" not in plan
    assert not re.search(r"Window \[[^\]]*\], \[\],", plan)


@pytest.mark.parametrize("job, sorts", [(O.edge_gap_mask, 3), (O.interpolate_nulls, 3), (O.resample_1min, 2),
                                        (O.regrid, 2)])
def test_sorted_series_lie_in_many_small_tasks(spark, sf001, job, sorts):
    plan = physical(job(spark, sf001))
    spread = re.findall(r"Exchange hashpartitioning\(recording#\d+, cons#\d+, svid#\d+, (\d+)\), (\w+)", plan)
    assert spread and set(spread) == {(str(SORT_TASKS), "REPARTITION_BY_NUM")}
    assert plan.count("Sort [") <= sorts


@pytest.mark.parametrize("job, keys", [(O.resample_1s, "recording, cons, svid, prn, secbin")])
def test_resampling_shrinks_rows_before_its_only_exchange(spark, sf001, job, keys):
    plan = physical(job(spark, sf001))
    assert exchanges(plan) == [keys]
    before = plan[plan.index("Exchange hashpartitioning"):]
    assert "Aggregate" in before and "SortAggregate" not in plan and "BatchEvalPython" not in plan


def test_slices_are_filtered_before_their_exchange(spark, sf001):
    plan = physical(O.slice_observations(spark, sf001, min_elev=30))
    assert "elev" in plan[plan.index("Exchange hashpartitioning"):].split("Filter", 1)[1].split("\n", 1)[0]
