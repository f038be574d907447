"""The live monitor: equal to the batch product, whatever the order of arrival, and after a stop."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ionospark.operators import stations as ST
from ionospark.plans import event_jobs as E
from ionospark.plans import products as P
from ionospark.plans.stream_jobs import stream_station_activity
from ionospark.streaming import activity_stream as A
from ionospark.tables import load

KEY = ["code", "minbin"]


@pytest.fixture(scope="module")
def want(spark, sf001):
    """The result by pandas from the one-minute batch product."""
    obs = E.all_observations(spark, sf001)
    codes = ST.nearest_station(ST.file_position(obs), load(spark, sf001, "stations")).select("recording", "code")
    rows = P.level3(obs).select("recording", "prn", "minbin", "s4_1", "elev").join(codes, "recording").toPandas()
    rows = rows[(rows["elev"] > 20) & rows["s4_1"].notna() & rows["code"].notna()]
    best = rows.groupby([*KEY, "prn"], as_index=False)["s4_1"].max().sort_values(
        [*KEY, "s4_1", "prn"], ascending=[True, True, False, True])
    groups = best.groupby(KEY)
    return pd.DataFrame({"satellites": groups.size(), "active": groups["s4_1"].agg(lambda s: (s > 0.2).sum()),
                         "peak_s4": groups["s4_1"].first(), "peak_prn": groups["prn"].first()})


def same(got, want):
    got = got.toPandas().set_index(KEY).sort_index()
    assert len(got) == len(want) > 5
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-9)


def test_all_records(spark, sf001, want):
    same(stream_station_activity(spark, sf001), want)


def test_late_and_repeated_records_around_a_stop(spark, sf001, want, tmp_path):
    obs = E.all_observations(spark, sf001)
    landing, minutes, checkpoint = (str(tmp_path / n) for n in ("landing", "minutes", "checkpoint"))
    part = F.pmod(F.xxhash64("recording", "seq"), F.lit(3))
    for parts in ([2, 0], [1, 0]):  # the second arrival fills gaps of the first and repeats a third of it
        obs.where(part.isin(parts)).repartition(3).write.mode("append").parquet(landing)
        records = spark.readStream.schema(obs.schema).option("maxFilesPerTrigger", 2).parquet(landing)
        A.start_monitor(records, minutes, checkpoint).awaitTermination()
    codes = ST.nearest_station(ST.file_position(obs), load(spark, sf001, "stations"))
    same(A.station_activity(A.current_minutes(spark.read.parquet(minutes)), codes), want)


def test_a_bound_on_lateness_keeps_punctual_records(spark, sf001, tmp_path):
    obs = load(spark, sf001, "observations")
    landing = str(tmp_path / "landing")
    obs.write.parquet(landing)
    records = spark.readStream.schema(obs.schema).parquet(landing)
    A.start_monitor(records, str(tmp_path / "minutes"), str(tmp_path / "checkpoint"), "2 hours").awaitTermination()
    got = A.current_minutes(spark.read.parquet(str(tmp_path / "minutes")))
    assert got.count() == A.satellite_minutes(obs).count() > 0
