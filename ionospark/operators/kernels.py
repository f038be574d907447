"""NumPy kernels for ordered per-satellite series.

These run inside Spark tasks (``applyInPandas``) on one series at a time:
Spark shuffles and groups the rows, the kernels only do the arithmetic that has
no built-in window form (rolling medians, recursive filters, FFTs). All
functions take and return NumPy arrays with NaN for missing values.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


# ---------------------------------------------------------------- filling


def interp_by_position(v: np.ndarray) -> np.ndarray:
    """Linear fill of NaN by row position; ends take the nearest value; all-NaN stays NaN."""
    v = np.asarray(v, dtype=float)
    ok = ~np.isnan(v)
    if ok.all() or not ok.any():
        return v.copy()
    pos = np.arange(len(v))
    return np.interp(pos, pos[ok], v[ok])


def backfill_then_forward(v: np.ndarray) -> np.ndarray:
    """Each NaN takes the next non-NaN value; trailing NaN take the previous one."""
    s = pd.Series(v, dtype=float)
    return s.bfill().ffill().to_numpy()


# ---------------------------------------------------------------- slip repair


def rolling_trend(d: np.ndarray, fs: float) -> np.ndarray:
    """Centred rolling median of steps over ``int(10 fs)`` rows, then back- and forward-filled.

    The window of row p covers p - w/2 .. p + w/2 - 1 and needs at least
    ``max(3, w // 10)`` non-null steps.
    """
    w = int(10 * fs)
    minp = max(3, w // 10)
    trend = pd.Series(d).rolling(window=w, center=True, min_periods=minp).median()
    return trend.bfill().ffill().to_numpy()


def slip_flags(y: np.ndarray, fs: float, threshold: float | None):
    """Steps and slip flags: a step is good when |d - trend| <= threshold; row 0 always slips."""
    n = len(y)
    d = np.full(n, np.nan)
    if n > 1:
        d[1:] = y[1:] - y[:-1]
    trend = rolling_trend(d, fs)
    if threshold is None or (isinstance(threshold, float) and math.isnan(threshold)):
        good = np.zeros(n, dtype=bool)
    else:
        with np.errstate(invalid="ignore"):
            good = np.abs(d - trend) <= threshold
    return d, ~good


def repair_slips(y: np.ndarray, fs: float | None, threshold: float | None):
    """Cycle-slip repair against a rolling median step.

    Returns (repaired, slip). With more than 20% slips in more than 10 rows the
    input is returned unrepaired. Otherwise slip steps are nulled, step 0 takes
    step 1, steps are filled linearly by position and re-integrated from y[0].
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n == 0:
        return y.copy(), np.zeros(0, dtype=bool)
    if fs is None or not np.isfinite(fs) or fs <= 0 or np.isnan(y).all():
        return np.full(n, np.nan), np.zeros(n, dtype=bool)
    d, slip = slip_flags(y, fs, threshold)
    if slip.sum() / n > 0.2 and n > 10:
        return y.copy(), slip
    dc = np.where(slip, np.nan, d)
    if n > 1:
        dc[0] = dc[1]
    dc = interp_by_position(dc)
    return y[0] + np.cumsum(dc), slip


def repair_slips_backfill(y: np.ndarray, fs: float | None, threshold: float = 10.0):
    """Slip repair without fallback: bad steps take the next good step (then the previous)."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n == 0:
        return y.copy(), np.zeros(0, dtype=bool)
    if fs is None or not np.isfinite(fs) or fs <= 0 or np.isnan(y).all():
        return np.full(n, np.nan), np.zeros(n, dtype=bool)
    d, slip = slip_flags(y, fs, threshold)
    dc = backfill_then_forward(np.where(slip, np.nan, d))
    if n > 1 and np.isnan(dc[0]):
        dc[0] = dc[1]
    if np.isnan(dc).all():
        return np.full(n, np.nan), slip
    return y[0] + np.cumsum(dc), slip


# ---------------------------------------------------------------- high-pass filter

SECTION_DAMPING = (math.sqrt(2 + math.sqrt(3)), math.sqrt(2), math.sqrt(2 - math.sqrt(3)))
BLOCK = 256


def section_coefficients(fs: float, f_cut: float = 0.1):
    """(g, p, r) of the three bilinear (not pre-warped) high-pass sections."""
    w = 2 * math.pi * f_cut
    q = 2 * fs
    out = []
    for a in SECTION_DAMPING:
        den = q * q + a * w * q + w * w
        out.append((q * q / den, 2 * (w * w - q * q) / den, (q * q - a * w * q + w * w) / den))
    return out


_AR2_OPERATORS: dict = {}


def _ar2_block_operators(p: float, r: float, block: int):
    """Zero-state Toeplitz operator and homogeneous responses of y[n] = u[n] - p y[n-1] - r y[n-2].

    Cached per coefficient set (a handful per sampling rate).
    """
    key = (p, r, block)
    if key not in _AR2_OPERATORS:
        _AR2_OPERATORS[key] = _build_ar2_operators(p, r, block)
    return _AR2_OPERATORS[key]


def _build_ar2_operators(p: float, r: float, block: int):
    h = np.zeros(block)
    h[0] = 1.0
    if block > 1:
        h[1] = -p
    for k in range(2, block):
        h[k] = -p * h[k - 1] - r * h[k - 2]
    idx = np.arange(block)
    lag = idx[None, :] - idx[:, None]
    toeplitz = np.where(lag >= 0, h[np.clip(lag, 0, block - 1)], 0.0)
    # responses to y[-1] = 1 (alpha) and to y[-2] = 1 (beta), with zero input
    alpha = np.zeros(block)
    beta = np.zeros(block)
    a1, a2, b1, b2 = 1.0, 0.0, 0.0, 1.0  # (y[n-1], y[n-2]) for each
    for k in range(block):
        a0 = -p * a1 - r * a2
        b0 = -p * b1 - r * b2
        alpha[k], beta[k] = a0, b0
        a1, a2 = a0, a1
        b1, b2 = b0, b1
    return toeplitz, alpha, beta


def ar2_filter(u: np.ndarray, p: float, r: float, block: int = BLOCK,
               before: tuple[float, float] = (0.0, 0.0)) -> np.ndarray:
    """Exact y[n] = u[n] - p y[n-1] - r y[n-2], block-parallel; ``before`` holds y[-1] and y[-2].

    Inside a block the zero-state response is a triangular Toeplitz product;
    only two carried values per block run sequentially, so a million samples
    need a few thousand Python steps instead of a million.
    """
    n = len(u)
    if n == 0:
        return np.zeros(0)
    nb = -(-n // block)
    padded = np.zeros(nb * block)
    padded[:n] = u
    toeplitz, alpha, beta = _ar2_block_operators(p, r, block)
    zs = padded.reshape(nb, block) @ toeplitz
    y1 = np.zeros(nb)  # y just before each block
    y2 = np.zeros(nb)
    c1, c2 = before
    last, prev = zs[:, -1], zs[:, -2] if block > 1 else zs[:, -1]
    a_l, a_p, b_l, b_p = alpha[-1], alpha[-2], beta[-1], beta[-2]
    for k in range(nb):
        y1[k], y2[k] = c1, c2
        c1, c2 = last[k] + a_l * y1[k] + b_l * y2[k], prev[k] + a_p * y1[k] + b_p * y2[k]
    y = zs + y1[:, None] * alpha[None, :] + y2[:, None] * beta[None, :]
    return y.reshape(-1)[:n]


#: The last two inputs of the high-pass filter and the last two outputs of each of its sections.
FILTER_STATE = 2 + 2 * len(SECTION_DAMPING)


def highpass_from(x: np.ndarray, fs: float, state: np.ndarray, f_cut: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Filter the next stretch of a series; returns it with the state for the stretch that follows."""
    y, after = np.asarray(x, dtype=float), []
    for k, (g, p, r) in enumerate(section_coefficients(fs, f_cut)):
        fed = np.concatenate((state[2 * k:2 * k + 2][::-1], y))
        after += [fed[-1], fed[-2]]
        y = ar2_filter(g * (fed[2:] - 2 * fed[1:-1] + fed[:-2]), p, r, before=tuple(state[2 * k + 2:2 * k + 4]))
    fed = np.concatenate((state[-2:][::-1], y))
    return y, np.array([*after, fed[-1], fed[-2]])


def state_after(state: np.ndarray, n: int, fs: float, f_cut: float = 0.1) -> np.ndarray:
    """What is left of a filter state after ``n`` inputs of zero."""
    step = np.stack([highpass_from(np.zeros(1), fs, one, f_cut)[1] for one in np.eye(FILTER_STATE)], axis=1)
    return np.linalg.matrix_power(step, n) @ state


def highpass(x: np.ndarray, fs: float | None, f_cut: float = 0.1) -> np.ndarray:
    """Causal sixth-order Butterworth-type high-pass from zero state (three sections).

    NaN at some row makes that row and every later one NaN, as a recursive
    filter would.
    """
    x = np.asarray(x, dtype=float)
    out = np.full(len(x), np.nan)
    if fs is None or not np.isfinite(fs) or fs <= 0:
        return out
    bad = np.flatnonzero(np.isnan(x))
    stop = bad[0] if len(bad) else len(x)
    out[:stop] = highpass_from(x[:stop], fs, np.zeros(FILTER_STATE), f_cut)[0]
    return out


def highpass_direct(x: np.ndarray, fs: float, f_cut: float = 0.1) -> np.ndarray:
    """Sample-by-sample reference form of ``highpass`` (slow; used in tests)."""
    y = np.asarray(x, dtype=float).copy()
    for g, p, r in section_coefficients(fs, f_cut):
        out = np.zeros(len(y))
        x1 = x2 = y1 = y2 = 0.0
        for i, xi in enumerate(y):
            yi = g * (xi - 2 * x1 + x2) - p * y1 - r * y2
            out[i] = yi
            x2, x1, y2, y1 = x1, xi, y1, yi
        y = out
    return y


# ---------------------------------------------------------------- masks


def edge_gap_mask(seconds: np.ndarray, phase: np.ndarray, fs: float | None,
                  gap_seconds: float = 2.0, pad_seconds: float = 180.0) -> np.ndarray:
    """True within round(fs × pad) rows (inclusive) of an end, a missing phase or a time gap."""
    n = len(phase)
    if n == 0 or fs is None or not np.isfinite(fs) or fs <= 0:
        return np.zeros(n, dtype=bool)
    pad = int(round(fs * pad_seconds))
    brk = np.isnan(np.asarray(phase, dtype=float))
    brk[0] = brk[-1] = True
    if n > 1:
        brk[1:] |= np.diff(np.asarray(seconds, dtype=float)) > gap_seconds
    idx = np.arange(n)
    big = n + pad + 10
    prev_brk = np.maximum.accumulate(np.where(brk, idx, -big))
    next_brk = np.minimum.accumulate(np.where(brk, idx, 2 * big)[::-1])[::-1]
    return ((idx - prev_brk) <= pad) | ((next_brk - idx) <= pad)


# ---------------------------------------------------------------- equalizer


def equalizer_coefficients(fs: float = 20.0, f_cut: float = 3.0):
    k = math.tan(math.pi * f_cut / fs)
    return 1.0 / (1.0 + k), (k - 1.0) / (k + 1.0)


def _first_order_pass(x: np.ndarray, b0: float, a1: float) -> np.ndarray:
    """u[n] = b0 (x[n] - x[n-1]) - a1 u[n-1], steady state at x[0] (u[0] = 0)."""
    dx = np.diff(x, prepend=x[0]) * b0
    return ar2_filter(dx, a1, 0.0)


def equalize_runs(x: np.ndarray, min_run: int = 600, gain: float = 11.0) -> np.ndarray:
    """Per run of consecutive non-NaN values longer than ``min_run``: x + gain × zero-phase high-pass."""
    x = np.asarray(x, dtype=float)
    out = x.copy()
    b0, a1 = equalizer_coefficients()
    ok = ~np.isnan(x)
    if not ok.any():
        return out
    edges = np.diff(np.concatenate(([0], ok.astype(int), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    for s, e in zip(starts, ends):
        if e - s <= min_run:
            continue
        seg = x[s:e]
        h = _first_order_pass(seg, b0, a1)
        h = _first_order_pass(h[::-1], b0, a1)[::-1]
        out[s:e] = seg + gain * h
    return out


# ---------------------------------------------------------------- step removal


def remove_steps(v: np.ndarray, threshold: float, substitute: bool = False) -> np.ndarray:
    """Cancel every raw step above ``threshold``; optionally put the next raw step in its place."""
    v = np.asarray(v, dtype=float)
    n = len(v)
    if n < 2:
        return v.copy()
    d = np.zeros(n)
    d[1:] = np.diff(v)
    flagged = np.abs(d) > threshold
    sub = np.zeros(n)
    if substitute:
        sub[:-1] = d[1:]
    shift = np.where(flagged, d - sub, 0.0)
    return v - np.cumsum(shift)


def remove_rate_jumps(v: np.ndarray, seconds: np.ndarray, threshold: float = 1e3,
                      cutoff: float = 5.0) -> np.ndarray:
    """Replace steps whose rate exceeds ``threshold`` by the previous corrected slope.

    Jumps are judged on raw values; the correction chains through corrected
    values, so consecutive jumps continue the last good slope.
    """
    v = np.asarray(v, dtype=float)
    t = np.asarray(seconds, dtype=float)
    n = len(v)
    if n < 2:
        return v.copy()
    dt = np.zeros(n)
    dt[1:] = np.diff(t)
    capped = np.minimum(dt, cutoff)
    d = np.zeros(n)
    d[1:] = np.diff(v)
    with np.errstate(divide="ignore", invalid="ignore"):
        rate = np.where(capped > 0, np.abs(d) / np.where(capped > 0, capped, 1.0), np.inf)
    flagged = np.zeros(n, dtype=bool)
    flagged[1:] = ~(rate[1:] <= threshold)
    steps = d.copy()  # corrected steps w[p] - w[p-1]
    for p in np.flatnonzero(flagged):
        if p == 1 or dt[p - 1] == 0:
            slope = 0.0
        else:
            slope = steps[p - 1] / dt[p - 1]
        steps[p] = slope * capped[p]
    out = np.empty(n)
    out[0] = v[0]
    out[1:] = v[0] + np.cumsum(steps[1:])
    return out


# ---------------------------------------------------------------- correlation


def normalized(x: np.ndarray) -> np.ndarray | None:
    x = np.asarray(x, dtype=float)
    c = x - x.mean()
    norm = np.sqrt(np.sum(c * c))
    if not np.isfinite(norm) or norm == 0:
        return None
    return c / norm


def cross_correlation(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """c[k] = Σ_t x[t+k] y[t] for k = -(n-1) .. n-1, by FFT."""
    n = len(x)
    if n == 0:
        return np.zeros(0)
    size = 1 << (2 * n - 1).bit_length()
    fx = np.fft.rfft(x, size)
    fy = np.fft.rfft(y[::-1], size)
    full = np.fft.irfft(fx * fy, size)[: 2 * n - 1]
    # full[j] = Σ x[i] y[n-1-(j-i)] -> lag k = j - (n-1)
    return full


def first_lag_below(acf_nonneg: np.ndarray, level: float) -> int:
    below = np.flatnonzero(acf_nonneg < level)
    return int(below[0]) if len(below) else len(acf_nonneg) - 1


# ---------------------------------------------------------------- binned slip repair

BIN_MICROS = 10_000_000


def repair_slips_binned(t_us: np.ndarray, y: np.ndarray, threshold: float = 10.0):
    """Slip repair against a trend of 10 s bin medians of the steps, linear in time.

    Each bin's median step is a knot at bin start + 5 s (bins on 10 s
    boundaries, empty bins give missing knots), plus one extrapolated knot
    before the first and after the last. A knot counts only where a sample has
    exactly its time stamp; the trend is linear in time between counted knots,
    missing before the first and constant after the last. Steps farther than
    ``threshold`` from the trend (or without a trend) are slips; they are
    back-filled from the next good step and summed, without y[0]. A series
    inside one bin comes back unchanged with no slips. ``t_us`` must be
    strictly increasing.
    """
    t_us = np.asarray(t_us, dtype=np.int64)
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n == 0:
        return y.copy(), np.zeros(0, dtype=bool)
    d = np.full(n, np.nan)
    d[1:] = np.diff(y)
    bins = t_us // BIN_MICROS
    b0, b1 = int(bins.min()), int(bins.max())
    if b0 == b1:
        return y.copy(), np.zeros(n, dtype=bool)
    med = pd.Series(d).groupby(bins).median().reindex(np.arange(b0, b1 + 1)).to_numpy()
    knot_t = np.arange(b0, b1 + 1, dtype=np.int64) * BIN_MICROS + BIN_MICROS // 2
    knot_t = np.concatenate(([knot_t[0] - (knot_t[1] - knot_t[0])], knot_t, [knot_t[-1] + (knot_t[-1] - knot_t[-2])]))
    med = np.concatenate(([med[0] - (med[1] - med[0])], med, [med[-1] + (med[-1] - med[-2])]))
    pos = np.searchsorted(t_us, knot_t)
    hit = (pos < n) & (t_us[np.minimum(pos, n - 1)] == knot_t) & ~np.isnan(med)
    trend = np.full(n, np.nan)
    if hit.any():
        kp, kv = pos[hit], med[hit]
        first = kp[0]
        trend[first:] = np.interp(t_us[first:].astype(float), t_us[kp].astype(float), kv)
    with np.errstate(invalid="ignore"):
        good = np.abs(trend - d) <= threshold
    dc = np.where(good, d, np.nan)
    if n > 1:
        dc[0] = dc[1]
    dc = pd.Series(dc).bfill().to_numpy()
    out = np.where(np.isnan(dc), np.nan, np.nancumsum(dc))
    return out, ~good
