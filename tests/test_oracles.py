"""Queries against DuckDB statements of the same results, on the sf0.01 and odd tables."""

import os

import pytest

from ionospark.plans import archive_jobs as A
from ionospark.plans import observation_jobs as O
from ionospark.plans import reference_jobs as R

from .compare import assert_same, duck

CASES = [
    (O.decode_constellation, O.DECODE_CONSTELLATION_SQL, ["cons"]),
    (O.prn_labels, O.PRN_LABEL_SQL, ["cons", "svid"]),
    (O.time_bins, O.TIME_BINS_SQL, ["recording", "secbin"]),
    (O.zero_to_null, O.ZERO_TO_NULL_SQL, ["recording", "seq", "cph1", "snr1"]),
    (O.sampling_rate, O.SAMPLING_RATE_SQL, ["recording"]),
    (O.s4, O.S4_SQL, ["recording", "prn", "minbin"]),
    (O.s4_corrected, O.S4_CORRECTED_SQL, ["recording", "prn", "minbin"]),
    (O.code_tec, O.CODE_TEC_SQL, ["recording", "seq"]),
    (O.carrier_tec, O.CARRIER_TEC_SQL, ["recording", "seq"]),
    (O.slip_threshold, O.SLIP_THRESHOLD_SQL, ["recording"]),
    (O.sample_interval, O.SAMPLE_INTERVAL_SQL, ["recording", "seq"]),
    (O.dedupe_epochs, O.DEDUPE_EPOCHS_SQL, ["recording", "seq"]),
    (O.order_series, O.ORDER_SERIES_SQL, ["recording", "rank"]),
    (O.normalize, O.NORMALIZE_SQL, ["recording", "seq"]),
    (O.resample_1s, O.RESAMPLE_1S_SQL, ["recording", "prn", "secbin"]),
    (O.resample_1min, O.RESAMPLE_1MIN_SQL, ["recording", "prn", "minbin"]),
    (O.interpolate_nulls, O.INTERPOLATE_NULLS_SQL, ["recording", "seq"]),
    (O.combine_recordings, O.COMBINE_RECORDINGS_SQL, ["recording", "seq", "cph1", "cph2"]),
    (O.edge_gap_mask, O.EDGE_GAP_MASK_SQL, ["recording", "seq"]),
    (O.regrid, O.REGRID_SQL, ["recording", "prn", "datetime"]),
    (R.file_position, R.FILE_POSITION_SQL, ["recording"]),
    (R.read_ismr, R.READ_ISMR_SQL, ["file", "line_no"]),
    (R.attach_station, R.ATTACH_STATION_SQL, ["recording"]),
    (R.select_signal_pair, R.SELECT_SIGNAL_PAIR_SQL, ["file", "datetime", "svid"]),
    (R.band_agreement, R.BAND_AGREEMENT_SQL, ["file", "svid", "minbin"]),
    (R.l1_l5_tec, R.L1_L5_TEC_SQL, ["file", "svid", "datetime", "tec"]),
    (R.haversine, R.HAVERSINE_SQL, ["recording", "ordinal"]),
    (R.nearest_station, R.NEAREST_STATION_SQL, ["recording"]),
    (R.dip_latitude, R.DIP_LATITUDE_SQL, ["ordinal"]),
    (R.ismr_prn, R.ISMR_PRN_SQL, ["svid"]),
    (R.read_measurements, R.READ_MEASUREMENTS_SQL, ["file", "line_no"]),
    (R.pivot_signals, R.PIVOT_SIGNALS_SQL, ["file", "datetime", "svid"]),
    (R.remove_steps, R.REMOVE_STEPS_SQL, ["file", "line_no"]),
    (R.ismr_s4, R.ISMR_S4_SQL, ["file", "line_no"]),
    (A.file_catalog, A.FILE_CATALOG_SQL, ["path"]),
    (A.pending_files, A.PENDING_FILES_SQL, ["path"]),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder_name, job, sql, key):
    folder = os.path.join(data_dir, folder_name)
    assert_same(job(spark, folder), duck(folder, sql), key, rel=1e-9, abs_=1e-6)
