"""Maximum a posteriori fit of the trend-and-seasonality model for one series (numpy).

The model, on ``z = y / y_scale`` and ``t = (ds - first_ds) / span_days``::

    z ~ Normal(g(t) * (1 + X beta), sigma)
    g(t) = m + k t + sum_j delta_j max(t - c_j, 0)
    k, m ~ Normal(0, 5)      delta_j ~ Laplace(0, 0.05)
    beta ~ Normal(0, 10)     sigma ~ HalfNormal(0.5)

``X`` holds the weekly (period 7, order 3) and yearly (period 365.25, order 10)
Fourier terms of the days since 1970-01-01, and a column of ones and zeros for the
days of each event, if the settings name any.  The negative log posterior is
minimised by block coordinate descent, each block solved exactly:

* ``beta`` given the trend is a ridge regression (closed form);
* ``(m, k, delta)`` given the seasonality is a lasso with ridge terms, solved
  by feature-sign search (an active-set method that copes with the nearly
  collinear changepoint columns);
* ``sigma`` given the rest is the positive root of a quadratic.

Every block step lowers the objective, so the iteration stops when it settles
(status ``ok``) or at the iteration cap (``not_converged``).  This is plain
per-series numpy; Spark runs it once per series through a grouped map.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class ModelSpec:
    """Settings of the model and its fit.  Prior scales may be ``math.inf``."""

    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    trend_prior_scale: float = 5.0
    sigma_prior_scale: float = 0.5
    weekly_period: float = 7.0
    weekly_order: int = 3
    yearly_period: float = 365.25
    yearly_order: int = 10
    max_iter: int = 3000
    tol: float = 1e-10
    min_sigma: float = 1e-6
    #: The days of each event, as days since 1970-01-01.
    event_days: tuple[tuple[int, ...], ...] = ()


def changepoint_positions(t: np.ndarray, spec: ModelSpec) -> np.ndarray:
    """Potential changepoints, evenly spread by observation rank over the first part of history."""
    hist = int(math.floor(len(t) * spec.changepoint_range))
    n_cp = min(spec.n_changepoints, hist - 1)
    if n_cp <= 0:
        return np.empty(0)
    idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
    return t[idx]


def fourier_features(d: np.ndarray, period: float, order: int) -> np.ndarray:
    """Columns sin 1, cos 1, sin 2, cos 2, ... of ``2 pi n d / period``.

    Higher harmonics come from the first by the angle-addition formulas, which
    needs one sine and one cosine per day instead of one per harmonic.
    """
    base = (2.0 * math.pi / period) * np.asarray(d, dtype=float)
    s1, c1 = np.sin(base), np.cos(base)
    out = np.empty((len(base), 2 * order))
    s, c = s1, c1
    for n in range(order):
        if n:
            s, c = s * c1 + c * s1, c * c1 - s * s1
        out[:, 2 * n] = s
        out[:, 2 * n + 1] = c
    return out


def _inv_sq(scale: float) -> float:
    return 0.0 if math.isinf(scale) else 1.0 / (scale * scale)


def lasso_qp(q: np.ndarray, b: np.ndarray, lam: np.ndarray, x0: np.ndarray, max_steps: int = 400):
    """Minimise ``0.5 x'Qx - b'x + sum lam_j |x_j|`` by feature-sign search.

    Coordinates with ``lam_j == 0`` are unpenalised and always active.  ``x0``
    is a warm start.  Returns the minimiser and whether optimality was reached.
    """
    p = len(b)
    pen = lam > 0
    free = ~pen
    x = x0.astype(float)
    x[pen & (np.abs(x) < 1e-15)] = 0.0
    scale = max(1.0, float(np.abs(b).max()) if p else 1.0, float(np.abs(q.diagonal()).max()) if p else 1.0)
    tol = 1e-10 * scale
    jitter = 1e-12 * scale

    active_ok = False
    qx = q @ x
    for _ in range(max_steps):
        active = free | (x != 0.0)
        s = np.sign(x)
        if active_ok:
            grad = qx - b
            viol = np.where(active, -np.inf, np.abs(grad) - lam)
            i = int(viol.argmax()) if p else 0
            if p == 0 or viol[i] <= tol:
                return x, True
            active[i] = True
            s[i] = -np.sign(grad[i])
        idx = active.nonzero()[0]
        rhs = b[idx] - lam[idx] * s[idx]
        sub = q[idx[:, None], idx]
        sub.flat[:: len(idx) + 1] += jitter
        try:
            new = np.linalg.solve(sub, rhs)
        except np.linalg.LinAlgError:
            new = np.linalg.lstsq(sub, rhs, rcond=None)[0]
        old = x[idx]
        # Candidates: the full step, and each point where a penalised
        # coefficient reaches zero on the way (that coefficient set to zero
        # exactly, so it leaves the active set).
        steps = [(1.0, -1)]
        crossing = pen[idx] & (old * new <= 0.0) & (old != 0.0)
        for j in crossing.nonzero()[0]:
            steps.append((old[j] / (old[j] - new[j]), idx[j]))
        best_x, best_f = None, math.inf
        for a, zeroed in steps:
            cand = x.copy()
            cand[idx] = old + a * (new - old)
            if zeroed >= 0:
                cand[zeroed] = 0.0
            size = np.abs(cand)
            cand[pen & (size < 1e-14)] = 0.0
            q_cand = q @ cand
            f = (0.5 * q_cand - b) @ cand + lam @ size
            if f < best_f:
                best_x, best_f, qx = cand, f, q_cand
        if best_x is None:
            return x, False
        x = best_x
        resid = qx - b + lam * np.sign(x)
        active_ok = bool((np.abs(resid[free | (x != 0.0)]) <= tol * 10).all())
    return x, False


class DayProducts:
    """What ``SquareSums`` gives, summed over the days each time: as exact as can be, and quick for few days."""

    def __init__(self, a: np.ndarray, x: np.ndarray):
        self.a, self.x = a, x

    def seasonal(self, theta: np.ndarray) -> np.ndarray:
        columns = self.x * (self.a @ theta)[:, None]
        return columns.T @ columns

    def trend(self, beta: np.ndarray, theta: np.ndarray | None = None):
        columns = self.a * (1.0 + self.x @ beta)[:, None]
        own = columns.T @ columns
        return own if theta is None else (own, columns.T @ (self.x * (self.a @ theta)[:, None]))


class SquareSums:
    """Sums of squares and products of the model's terms for any coefficients, without going back to the days.

    Between two changepoints the trend is a straight line.  So all the fit needs of such a
    stretch of days are the sums of products of two seasonal columns, each also weighted by
    the time and by its square.  Long stretches are cut, so that all have about the same
    number of days.
    """

    def __init__(self, t: np.ndarray, x: np.ndarray, changepoints: np.ndarray):
        n = len(t)
        edges = np.unique(np.concatenate([[0, n], np.searchsorted(t, changepoints)]))
        length = min(int(np.median(np.diff(edges))) + 1, 64)
        starts = np.concatenate([np.arange(lo, hi, length) for lo, hi in zip(edges[:-1], edges[1:])])
        counts = np.diff(np.append(starts, n))
        middle = (t[starts] + t[starts + counts - 1]) / 2.0
        width, row = 1 + x.shape[1], np.arange(counts.max())
        rows = np.minimum(starts[:, None] + row, n - 1)
        known = (row < counts[:, None]).astype(float)
        since = t[rows] - middle[:, None]
        self.sums = np.empty((3, len(starts), width, width))
        for i in range(0, len(starts), 8):  # a few at a time stay in the processor's cache
            part = slice(i, i + 8)
            plain = np.empty((*rows[part].shape, width))
            plain[:, :, 0] = 1.0
            plain[:, :, 1:] = x.take(rows[part], axis=0)
            plain *= known[part, :, None]
            timed = plain * since[part, :, None]
            np.matmul(plain.transpose(0, 2, 1), plain, out=self.sums[0, part])
            np.matmul(plain.transpose(0, 2, 1), timed, out=self.sums[1, part])
            np.matmul(timed.transpose(0, 2, 1), timed, out=self.sums[2, part])
        #: Each trend column's value in the middle of a stretch, and its slope there.
        late = middle[:, None] > changepoints
        self.level = np.column_stack([np.ones_like(middle), middle, np.where(late, middle[:, None] - changepoints, 0.0)])
        self.slope = np.column_stack([np.zeros_like(middle), np.ones_like(middle), late])

    def seasonal(self, theta: np.ndarray) -> np.ndarray:
        """Products of the seasonal columns times the trend."""
        level, slope = self.level @ theta, self.slope @ theta
        weights = np.concatenate([level * level, 2.0 * level * slope, slope * slope])
        width = self.sums.shape[-1]
        return (weights @ self.sums.reshape(len(weights), -1)).reshape(width, width)[1:, 1:]

    def trend(self, beta: np.ndarray, theta: np.ndarray | None = None):
        """Products of the trend columns times the seasonality; with ``theta`` also those with the columns of ``seasonal``."""
        effect = np.concatenate([[1.0], beta])
        by_column = self.sums @ effect
        s0, s1, s2 = (by_column @ effect)[:, :, None]
        own = self.level.T @ (s0 * self.level + s1 * self.slope) + self.slope.T @ (s1 * self.level + s2 * self.slope)
        if theta is None:
            return own
        level, slope = (self.level @ theta)[:, None], (self.slope @ theta)[:, None]
        c0, c1, c2 = by_column[:, :, 1:]
        return own, self.level.T @ (level * c0 + slope * c1) + self.slope.T @ (level * c1 + slope * c2)


@dataclass
class FitResult:
    """One series' fit: status, data summary and coefficients (None when not fitted).

    ``first_d`` is the first fitted day as days since 1970-01-01.
    """

    status: str
    n_obs: int
    first_d: int
    span_days: int
    y_scale: float | None = None
    k: float | None = None
    m: float | None = None
    sigma: float | None = None
    changepoints: list | None = None
    delta: list | None = None
    beta_weekly: list | None = None
    beta_yearly: list | None = None
    beta_events: list | None = None
    iterations: int = 0


class SeriesTerms:
    """What the fits of one series have in common, whatever the prior scale of its rate changes.

    Working this out takes about half the time of a fit.  ``d`` and ``y`` are as in ``fit_series``.
    """

    def __init__(self, d: np.ndarray, y: np.ndarray, spec: ModelSpec):
        d = np.asarray(d, dtype=float)
        y = np.asarray(y, dtype=float)
        keep = np.isfinite(d) & np.isfinite(y)
        d, y = d[keep], y[keep]
        if len(d):
            days, inv = np.unique(d, return_inverse=True)
            y = np.bincount(inv, weights=y, minlength=len(days))
            d = days
        #: Each prior scale's fit, and whether its trend ever bent on the way.
        self.fits: dict[float, tuple[FitResult, bool]] = {}
        self.n = n = len(d)
        self.first = int(d[0]) if n else 0
        self.span = int(d[-1] - d[0]) if n else 0
        if n < 2:
            return
        t = (d - d[0]) / self.span
        self.y_scale = float(np.max(np.abs(y))) or 1.0
        self.z = y / self.y_scale

        self.cps = cps = changepoint_positions(t, spec)
        self.a = a = np.empty((n, 2 + len(cps)))
        a[:, 0] = 1.0
        a[:, 1] = t
        if len(cps):
            a[:, 2:] = np.maximum(t[:, None] - cps[None, :], 0.0)
        xw = fourier_features(d, spec.weekly_period, spec.weekly_order)
        xy = fourier_features(d, spec.yearly_period, spec.yearly_order)
        self.x = np.hstack([xw, xy, *[np.isin(d, days)[:, None].astype(float) for days in spec.event_days]])
        #: The least-squares line, from which each fit starts.
        self.line = np.linalg.lstsq(a[:, :2], self.z, rcond=None)[0]
        # With few days for so many coefficients the noise can all but vanish, and rounding then counts.
        few = n <= 8 * (a.shape[1] + self.x.shape[1])
        self.sums = DayProducts(a, self.x) if few else SquareSums(t, self.x, cps)
        #: The seasonality around that line with what the trend's first step needs, once a fit has found it.
        self.first_season = None


def fit_series(d: np.ndarray, y: np.ndarray, spec: ModelSpec = ModelSpec(), known: dict | None = None) -> FitResult:
    """Fit one series given its days since epoch ``d`` and values ``y``.

    Rows with a missing value are ignored and duplicate days are summed, so
    the caller may pass raw daily rows in any order.  Fits of the same rows with
    several settings are faster if all get the same dictionary ``known``, empty at first,
    and the largest prior scale of rate changes comes first: if its trend stayed straight
    in every step, smaller scales lead through the same steps.
    """
    shared = None if known is None else replace(spec, changepoint_prior_scale=1.0)
    series = known[shared] if known and shared in known else SeriesTerms(d, y, spec)
    if known is not None:
        known[shared] = series
    n = series.n
    if n < 2:
        return FitResult("insufficient_data", n, series.first, 0)
    for scale, (result, bent) in series.fits.items():
        if spec.changepoint_prior_scale == scale or (spec.changepoint_prior_scale < scale and not bent):
            return result
    z, a, x, sums = series.z, series.a, series.x, series.sums
    n_cp, n_beta = len(series.cps), x.shape[1]
    first_event = 2 * (spec.weekly_order + spec.yearly_order)

    trend_ridge = np.zeros(2 + n_cp)
    trend_ridge[:2] = _inv_sq(spec.trend_prior_scale)
    lam_unit = np.zeros(2 + n_cp)
    if not math.isinf(spec.changepoint_prior_scale):
        lam_unit[2:] = 1.0 / spec.changepoint_prior_scale
    beta_ridge = _inv_sq(spec.seasonality_prior_scale)
    sigma_inv_sq = _inv_sq(spec.sigma_prior_scale)

    # Start from the least-squares line and no seasonality.
    theta = np.zeros(2 + n_cp)
    theta[:2] = series.line
    beta = np.zeros(n_beta)

    def noise_var(rss):
        if sigma_inv_sq == 0.0:
            v = rss / n
        else:
            v = 2.0 * rss / (n + math.sqrt(n * n + 4.0 * rss * sigma_inv_sq))
        return max(v, spec.min_sigma**2)

    def objective(rss, var, theta, beta):
        f = n * 0.5 * math.log(var) + rss / (2.0 * var) + var * sigma_inv_sq / 2.0
        f += 0.5 * float(trend_ridge @ (theta * theta)) + float(lam_unit @ np.abs(theta))
        f += 0.5 * beta_ridge * float(beta @ beta)
        return f

    ridge_all = np.concatenate([trend_ridge, np.full(n_beta, beta_ridge)])
    lam_all = np.concatenate([lam_unit, np.zeros(n_beta)])
    n_theta = 2 + n_cp

    def penalty(theta, beta):
        """The prior's part of the objective (before weighting by the noise)."""
        pen = 0.5 * float(trend_ridge @ (theta * theta)) + float(lam_unit @ np.abs(theta))
        return pen + 0.5 * beta_ridge * float(beta @ beta)

    def terms(theta, beta):
        """Residual sum of squares and prior penalty."""
        r = z - (a @ theta) * (1.0 + x @ beta)
        return float(r @ r), penalty(theta, beta)

    def season(theta, var):
        g = a @ theta
        lhs = sums.seasonal(theta) + (var * beta_ridge + 1e-12) * np.eye(n_beta)
        beta = np.linalg.solve(lhs, (g * (z - g)) @ x)
        return beta, sums.trend(beta) + np.diag(var * trend_ridge), ((1.0 + x @ beta) * z) @ a

    def block_step(theta, var, found=None):
        beta, q, target = found or season(theta, var)
        theta, _ = lasso_qp(q, target, var * lam_unit, theta)
        return theta, beta

    q = np.empty((n_theta + n_beta, n_theta + n_beta))

    def joint_step(theta, beta, var, current):
        # Proximal Gauss-Newton: linearise g*(1 + X beta) around the current
        # point, solve the penalised least squares exactly, then backtrack on
        # the true objective.  ``current`` is (rss, penalty) at the start.
        g = a @ theta
        w = 1.0 + x @ beta
        r = z - g * w
        p0 = np.concatenate([theta, beta])
        q[:n_theta, :n_theta], q[:n_theta, n_theta:] = sums.trend(beta, theta)
        q[n_theta:, :n_theta] = q[:n_theta, n_theta:].T
        q[n_theta:, n_theta:] = sums.seasonal(theta)
        target = q @ p0 + np.concatenate([(w * r) @ a, (g * r) @ x])
        q.flat[:: len(q) + 1] += var * ridge_all
        p_new, _ = lasso_qp(q, target, var * lam_all, p0)
        f0 = 0.5 * current[0] + var * current[1]
        step = p_new - p0
        alpha = 1.0
        while alpha > 1e-6:
            cand = p0 + alpha * step
            cand[2:n_theta][np.abs(cand[2:n_theta]) < 1e-14] = 0.0
            cand_terms = terms(cand[:n_theta], cand[n_theta:])
            if 0.5 * cand_terms[0] + var * cand_terms[1] <= f0:
                return cand[:n_theta], cand[n_theta:], cand_terms
            alpha *= 0.5
        return theta, beta, None

    current = terms(theta, beta)
    var = noise_var(current[0])
    prev = math.inf
    status = "not_converged"
    it, bent = 0, False
    for it in range(1, spec.max_iter + 1):
        moved = None
        if it > 2:
            theta, beta, moved = joint_step(theta, beta, var, current)
        if moved is None:
            if it == 1 and series.first_season is None:
                series.first_season = season(theta, var)
            theta, beta = block_step(theta, var, series.first_season if it == 1 else None)
            current = terms(theta, beta)
        else:
            current = moved
        bent = bent or bool(theta[2:].any())
        rss = current[0]
        var = noise_var(rss)
        f = objective(rss, var, theta, beta)
        if abs(prev - f) <= spec.tol * max(1.0, abs(f)):
            status = "ok"
            break
        prev = f

    result = FitResult(
        status=status,
        n_obs=n,
        first_d=series.first,
        span_days=series.span,
        y_scale=series.y_scale,
        k=float(theta[1]),
        m=float(theta[0]),
        sigma=math.sqrt(var),
        changepoints=[float(c) for c in series.cps],
        delta=[float(v) for v in theta[2:]],
        beta_weekly=[float(v) for v in beta[: 2 * spec.weekly_order]],
        beta_yearly=[float(v) for v in beta[2 * spec.weekly_order : first_event]],
        beta_events=[float(v) for v in beta[first_event:]],
        iterations=it,
    )
    series.fits[spec.changepoint_prior_scale] = result, bent
    return result
