"""Brute-force reference implementations of the fitted models, sharing no code with the library."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd

from tests.support import table

INTERCEPT_PRIORS = {
    "kf": [(1.5, 1)],
    "ms": [(3, 1), (1, 1)],
    "comp": [(0, 1e-4), (0, 1e-4)],
}
RANGES = {
    "n": (0, math.inf),
    "yf": (0, 2),
    "mf": (-math.inf, math.inf),
    "s": (0, 1),
    "h": (0, 1),
    "o": (0, 1),
}
INDEXES = ("outcome", "dau_id", "yr", "mon", "age", "sex")


def node(term: str, **indexes) -> tuple:
    return term, *(indexes.get(name) for name in INDEXES)


def fits_by_key(df, *keys: str) -> dict[tuple, dict[tuple, dict]]:
    """Collect a DataFrame of fitted nodes into a nested ``{fit key: {node: row}}`` dict."""
    fits = defaultdict(dict)
    for row in df.toArrow().to_pylist():
        nodes = fits[tuple(row[key] for key in keys)]
        assert node(**row) not in nodes
        nodes[node(**row)] = row
    return fits


def load_family_cells(folder: str, family: str) -> pd.DataFrame:
    """Load the cells that a model family is fitted to, with their outcome ``counts``."""
    if family == "comp":
        cells = table(folder, "composition_counts").assign(sex=None, mon=None, wsi=0.0)
        return cells.assign(counts=cells[["young", "female", "male"]].values.tolist())
    cells = table(folder, "exposure_counts").merge(winters(folder), how="left")
    outcomes = (
        [cells.harvested + cells.other]
        if family == "kf"
        else [cells.harvested, cells.other]
    )
    return cells.assign(counts=list(zip(cells.survived, *outcomes)))


def winters(folder: str) -> pd.DataFrame:
    winter_index = table(folder, "winter_index")
    return winter_index[np.isfinite(winter_index.wsi)]


def jacobian(function, point: np.ndarray, step=1e-5) -> np.ndarray:
    """Approximate the Jacobian by central differences, with the input dimension as the last axis."""
    steps = np.diag(step * np.ones(len(point)))
    return np.stack(
        [(function(point + d) - function(point - d)) / (2 * d.sum()) for d in steps],
        axis=-1,
    )


def hessian(function, point: np.ndarray, step) -> np.ndarray:
    return jacobian(lambda x: jacobian(function, x, step), point, step)


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(np.concatenate([logits, np.zeros_like(logits[..., :1])], axis=-1))
    return odds / odds.sum(axis=-1, keepdims=True)


def annual_rates(monthly: np.ndarray) -> np.ndarray:
    cumulative = np.eye(monthly.shape[1])[0]
    for rates in monthly:
        cumulative = np.append(0, cumulative[1:]) + cumulative[0] * rates
    return cumulative


def get_sd_node(effect: tuple) -> tuple | None:
    """Return the standard deviation node of a random effect, or None for any other node."""
    term, outcome, _, _, mon, _, _ = effect
    if term.endswith("_eff") and term != "wsi_eff":
        return node(f"sd_{term.removesuffix('_eff')}", outcome=outcome, mon=mon)
    return None


def updated_sds(second_moments: dict[tuple, float]) -> dict[tuple, float]:
    moments_by_sd = defaultdict(list)
    for name, moment in second_moments.items():
        moments_by_sd[get_sd_node(name)].append(moment)
    return {
        sd: min(max(np.mean(moments) ** 0.5, 0.001), 100)
        for sd, moments in moments_by_sd.items()
        if sd
    }


class DenseRates:
    """A survival or composition model backed by a dense design matrix with one column per node."""

    def __init__(self, family: str, variant: str, cells: pd.DataFrame):
        self.family, self.variant = family, variant
        self.outcomes = range(1, len(INTERCEPT_PRIORS[family]) + 1)
        cells = cells.to_dict("records")
        self.nodes = list(
            {
                name: None
                for cell in cells
                for k in self.outcomes
                for name in self.terms(cell, k)
            }
        )
        self.design = self.rows(cells)
        self.counts = np.array([cell["counts"] for cell in cells])
        self.mode = np.zeros(len(self.nodes))

    def terms(self, cell: dict, outcome: int) -> dict[tuple, float]:
        flags = self.variant.split("_")
        terms = {
            node(
                "mu", outcome=outcome, sex=cell["sex"] if "feSex" in flags else None
            ): 1
        }
        if "wsi" in flags and outcome == 1:
            terms[node("wsi_eff", outcome=1)] = cell["wsi"]
        if "dreSpace" in flags or "dD" in flags:
            terms[node("dau_eff", outcome=outcome, dau_id=cell["dau_id"])] = 1
        if "mreTime" in flags or "tT" in flags:
            term = "yr_eff" if "tT" in flags else "month_eff"
            terms[node(term, outcome=outcome, yr=cell["yr"], mon=cell["mon"])] = 1
        return terms

    def rows(self, cells: list[dict]) -> np.ndarray:
        design = np.zeros((len(cells), len(self.outcomes), len(self.nodes)))
        column_index = {name: i for i, name in enumerate(self.nodes)}
        for row, cell in zip(design, cells):
            for outcome in self.outcomes:
                for name, value in self.terms(cell, outcome).items():
                    row[outcome - 1, column_index[name]] = value
        return design

    def _prior(self, name: tuple, sds) -> tuple[float, float]:
        if name[0] == "mu":
            return INTERCEPT_PRIORS[self.family][name[1] - 1]
        return 0, 0.001 if name[0] == "wsi_eff" else sds[get_sd_node(name)] ** -2

    def solve(self, sds) -> "DenseRates":
        means, taus = np.array([self._prior(name, sds) for name in self.nodes]).T
        trials = self.counts.sum(axis=1, keepdims=True)
        flat_design = self.design.reshape(-1, len(self.nodes))
        for _ in range(200):
            p = softmax(self.design @ self.mode)[:, :-1]
            gradient = (
                self.counts[:, :-1] - trials * p
            ).ravel() @ flat_design - taus * (self.mode - means)
            weights = (trials * p)[:, :, None] * (np.eye(p.shape[1]) - p[:, None, :])
            self.data_information = flat_design.T @ (weights @ self.design).reshape(
                flat_design.shape
            )
            self.covariance = np.linalg.inv(self.data_information + np.diag(taus))
            step = self.covariance @ gradient
            self.mode += step / max(1, np.abs(step).max())
            if np.abs(step).max() < 1e-9:
                return self
        raise AssertionError("The dense fit did not converge")

    def predict(self, cells: list[dict], transform) -> tuple[np.ndarray, np.ndarray]:
        """Return ``transform`` applied to the cells' rates at the mode, and its delta-method standard errors."""
        design = self.rows(cells)
        logits = design @ self.mode
        logit_jacobian = jacobian(
            lambda x: transform(softmax(x.reshape(logits.shape))), logits.ravel()
        )
        node_jacobian = logit_jacobian @ design.reshape(logits.size, -1)
        return transform(softmax(logits)), np.sqrt(
            (node_jacobian @ self.covariance * node_jacobian).sum(axis=-1)
        )


def _normal(
    value: float,
    mean: float,
    variance: float,
    lower: float = -math.inf,
    upper: float = math.inf,
) -> float:
    if not lower <= value <= upper or variance <= 0:
        return -math.inf
    scale = math.sqrt(2 * variance)
    mass = (math.erf((upper - mean) / scale) - math.erf((lower - mean) / scale)) / 2
    return -(((value - mean) / scale) ** 2) - math.log(
        math.sqrt(math.pi) * scale * mass
    )


class PopulationPosterior:
    """The log posterior for one study's ``ready`` herds, as a function of a dict of node values.

    If ``observed_to`` (the last year of observed harvests) is given, each herd is extended by one year and
    process errors are standardised.
    """

    def __init__(
        self,
        folder: str,
        study_id: int,
        estimates: pd.DataFrame | None = None,
        observed_to=math.inf,
    ):
        herds = table(folder, "check_population_inputs").query(
            "ready and study_id == @study_id"
        )
        self.observed_to, herds = observed_to, herds.assign(
            last_yr=herds.last_yr + (observed_to < math.inf)
        )
        self.herds = {
            herd.dau_id: herd
            for herd in herds.merge(table(folder, "herds")).itertuples()
        }
        self.harvest = (
            table(folder, "harvest_totals")
            .set_index(["dau_id", "yr", "age", "sex"])
            .harvested.to_dict()
        )
        priors = table(folder, "rate_priors").query("study_id == @study_id")
        self.priors = {
            (prior.kind, prior.age, prior.sex): prior for prior in priors.itertuples()
        }
        self.estimates = defaultdict(list)
        for estimate in (
            table(folder, "usable_estimates") if estimates is None else estimates
        ).itertuples():
            self.estimates[estimate.dau_id, estimate.yr].append(estimate)
        self.years = [
            (dau, yr)
            for dau, herd in self.herds.items()
            for yr in range(herd.first_yr, herd.last_yr + 1)
        ]

    def is_free(self, name: tuple) -> bool:
        term, _, dau, yr, _, age, sex = name
        is_copy = term == "n" and (age, sex) == (1, 2) and yr > self.herds[dau].first_yr
        return not is_copy and not term.startswith("sd_")

    def _prior(self, values: dict, name: tuple) -> float:
        term, outcome, dau, yr, _, age, sex = name
        if term == "n":
            observed_harvest = self.harvest.get((dau, yr, age, sex), 0) * (
                yr <= self.observed_to
            )
            return 0 if values[name] >= max(1, observed_harvest) else -math.inf
        if term == "r_mu":
            prior = self.priors["r", 3, 1]
            return _normal(values[name], math.log(prior.mean), 1 / prior.tau, -1, 2)
        if term == "base":
            prior = self.priors["sho"[outcome - 1], age, sex]
            return _normal(values[name], prior.mean, 1 / prior.tau, 0, 1)
        return _normal(
            values[name],
            0,
            values[get_sd_node(name)] ** 2,
            *((-5, 5) if term == "r_eff" else ()),
        )

    def _process(self, value: float, mean: float, variance: float) -> float:
        return (
            -((value - mean) ** 2) / variance / 2
            if self.observed_to < math.inf
            else _normal(value, mean, variance)
        )

    def _herd_year(self, values: dict, dau: int, yr: int) -> float:
        herd = self.herds[dau]

        def n(age: int, sex: int, year: int = yr) -> float:
            return values[
                "n",
                None,
                dau,
                year,
                None,
                age,
                1 if age == 1 and year > herd.first_yr else sex,
            ]

        def get_effect(term: str, year: int, sex: int | None = None) -> float:
            herd_key = (term, None, dau, None, None, None, sex)
            year_key = (term, None, None, year, None, None, sex)
            return values.get(herd_key, values.get(year_key, 0))

        def compute_rates(age: int, sex: int, year: int = yr) -> dict[str, float]:
            s, h, o = (
                values["base", outcome, None, None, None, age, sex]
                for outcome in (1, 2, 3)
            )
            s *= math.exp(
                get_effect("js_eff", year)
                if age == 2
                else get_effect("as_eff", year, sex)
            )
            return {"s": s / (s + h + o), "h": h / (s + h + o), "o": o / (s + h + o)}

        r = math.exp(values[node("r_mu")] + get_effect("r_eff", yr))
        total = 0.0
        classes = [(age, sex) for age in (1, 2, 3) for sex in (1, 2)]
        if yr == herd.first_yr:
            sizes = (
                herd.fawn_f,
                herd.fawn_m,
                herd.juv_f,
                herd.juv_m,
                herd.adult_f,
                herd.adult_m,
            )
            total += sum(
                _normal(n(*group), size, 20 * size, 0)
                for group, size in zip(classes, sizes)
            )
        else:
            total += self._process(n(1, 1), 0.5 * r * n(3, 1), 0.5 * r * n(3, 1))
        for age, sex in classes[2:]:
            size, harvested, h = (
                n(age, sex),
                self.harvest.get((dau, yr, age, sex)),
                compute_rates(age, sex)["h"],
            )
            if harvested is not None and yr <= self.observed_to:
                total += (
                    math.lgamma(size + 1)
                    - math.lgamma(harvested + 1)
                    - math.lgamma(size - harvested + 1)
                )
                total += harvested * math.log(h) + (size - harvested) * math.log(1 - h)
            if yr > herd.first_yr:
                remaining = (
                    n(age - 1, sex, yr - 1)
                    + (age == 3) * n(3, sex, yr - 1)
                    - self.harvest[dau, yr - 1, age, sex]
                )
                o = compute_rates(age, sex, yr - 1)["o"]
                total += self._process(
                    size, remaining * (1 - o), abs(remaining * o * (1 - o) + 0.001)
                )
        bucks_per_doe = (n(2, 2) + n(3, 2) + 0.001) / (n(2, 1) + n(3, 1) + 0.001)
        herd_stats = {
            "n": sum(n(*group) for group in classes),
            "yf": r,
            "mf": bucks_per_doe,
        }
        for obs in self.estimates[dau, yr]:
            predicted = (
                herd_stats[obs.kind]
                if obs.kind in herd_stats
                else compute_rates(obs.age, obs.sex)[obs.kind]
            )
            total += _normal(obs.mean, predicted, 1 / obs.tau, *RANGES[obs.kind])
        return total

    def around(self, values: dict, *names: tuple) -> float:
        """Sum the log posterior terms that depend on any of the given nodes."""
        total = sum(self._prior(values, name) for name in set(names))
        affected_years = {
            (dau, yr)
            for _, _, node_dau, node_yr, *_ in names
            for dau, yr in self.years
            if node_dau in (None, dau) and node_yr in (None, yr, yr - 1)
        }
        return (
            total
            if total == -math.inf
            else total + sum(self._herd_year(values, *year) for year in affected_years)
        )
