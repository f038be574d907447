"""Known answers and brute-force checks of the NumPy series kernels."""

import numpy as np
import pytest

from ionospark.operators import kernels as K


def test_section_coefficients_at_10hz():
    g, p, r = K.section_coefficients(10)[0]
    assert g == pytest.approx(0.941905288, abs=1e-9)
    assert p == pytest.approx(-1.881951330, abs=1e-9)
    assert r == pytest.approx(0.885669823, abs=1e-9)


@pytest.mark.parametrize("fs", [10, 20, 50])
def test_blocked_highpass_equals_direct_recursion(fs):
    rng = np.random.default_rng(fs)
    n = 3 * K.BLOCK + 17
    x = 1e6 + np.cumsum(rng.normal(size=n)) + 40.0 * np.arange(n)
    assert np.allclose(K.highpass(x, fs), K.highpass_direct(x, fs), rtol=1e-9, atol=1e-6)


def test_highpass_gain():
    n = 200_000
    t = np.arange(n) / 10
    for f, gain, tol in [(0.01, 1.0e-6, 1e-7), (0.1, 0.707804, 2e-3)]:
        y = K.highpass(np.sin(2 * np.pi * f * t), 10)
        assert np.max(np.abs(y[n // 2:])) == pytest.approx(gain, abs=tol)


def test_highpass_nan_propagates_forward_only():
    x = np.arange(50, dtype=float)
    x[20] = np.nan
    y = K.highpass(x, 10)
    assert np.isfinite(y[:20]).all() and np.isnan(y[20:]).all()


def test_repair_slips_known_answer():
    y = 2.0 * np.arange(200)
    y[100:] += 50
    rep, slip = K.repair_slips(y, 10, 1.0)
    assert list(np.flatnonzero(slip)) == [0, 100]
    assert np.allclose(rep, 2 * np.arange(200) + 2)


def test_repair_slips_fallback_and_short_series():
    noisy = np.cumsum(np.random.default_rng(0).normal(scale=50, size=100))
    rep, slip = K.repair_slips(noisy, 10, 1e-6)
    assert slip.mean() > 0.2 and np.array_equal(rep, noisy)
    rep, slip = K.repair_slips(np.arange(8.0), 10, 1.0)
    assert slip.all() and np.isnan(rep).all()


def test_edge_gap_mask_unbroken_series():
    m = K.edge_gap_mask(np.arange(4000) / 10, np.ones(4000), 10)
    free = np.flatnonzero(~m)
    assert free[0] == 1801 and free[-1] == 2198 and len(free) == 398


def test_remove_steps_known_answer():
    v = np.array([0.0, 1.0, 12.0, 13.0])
    assert list(K.remove_steps(v, 5)) == [0, 1, 1, 2]
    assert list(K.remove_steps(v, 5, substitute=True)) == [0, 1, 2, 3]


def test_remove_rate_jumps_chains():
    t = np.arange(6, dtype=float)
    v = np.array([0.0, 1.0, 2.0, 100.0, 200.0, 201.0])
    out = K.remove_rate_jumps(v, t, threshold=10, cutoff=5)
    assert list(out) == [0, 1, 2, 3, 4, 5]


def test_equalizer_coefficients():
    b0, a1 = K.equalizer_coefficients()
    assert b0 == pytest.approx(0.662459848, abs=1e-9)
    assert a1 == pytest.approx(-0.324919696, abs=1e-9)


def test_equalizer_short_runs_pass_through():
    x = np.arange(700, dtype=float)
    x[300] = np.nan
    assert np.array_equal(K.equalize_runs(x), x, equal_nan=True)


def test_cross_correlation_brute_force():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=37), rng.normal(size=37)
    n = len(x)
    brute = [sum(x[t + k] * y[t] for t in range(n) if 0 <= t + k < n) for k in range(-(n - 1), n)]
    assert np.allclose(K.cross_correlation(x, y), brute)


def test_interp_by_position():
    v = np.array([np.nan, 1.0, np.nan, np.nan, 4.0, np.nan])
    assert list(K.interp_by_position(v)) == [1, 1, 2, 3, 4, 4]
