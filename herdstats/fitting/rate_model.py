"""NumPy implementations of the survival and composition models for one shard of herds."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from herdstats.fitting.newton import Derivatives, Model, Search, unknowns
from herdstats.fitting.shards import Shard
from herdstats.fitting.stacks import Cells, search_in_stacks
from herdstats.functions.calendar import MONTHS
from herdstats.models import (
    FATES,
    KNOWN_FATE,
    SEX_SWITCH,
    SEXES,
    WINTER_SLOPE_TAU,
    WINTER_SWITCH,
    RateFamily,
)
from herdstats.operators.surveys import RATIOS, SHARES

# Terms excluded from a variant stay in the parameter vector, fixed at 0 by a very high prior precision.
DISABLED_EFFECT = {"tau": 1e30, "pool": -1, "reported": False}

# Studies with more years than this merge consecutive years with identical data. This does not change the result.
MAX_SEPARATE_YEARS = 30
# Maximum number of spell gradients held in memory at once.
SPELL_BATCH_SIZE = 4096


class Terms(NamedTuple):
    """Each outcome's intercept, slope, herd effect and period effects, indexed by herd, sex and year."""

    values: np.ndarray
    covariance: np.ndarray


class RateModel(Model):
    """Multinomial logit model with additive sex, herd, period and winter effects.

    Only periods observed in the study get their own effect. Unobserved periods depend only on the prior, so they share
    one placeholder effect per calendar month. Likewise, consecutive years with neither counts nor a winter index share
    one prediction covering ``n_years``, so an outlier year costs no more than an adjacent one. The same holds when a
    mistyped date extends a history by centuries: identical years are merged and counted in ``copies``.

    If the ``n_occasions`` setting is present, only that many leading months of each year are used; the default is all.
    """

    tolerance = 1e-14
    merges_years = True
    couples_periods = False
    n_deaths = np.zeros(0)

    def __init__(self, family: RateFamily, shard: Shard):
        settings = shard.settings
        variant = shard.settings["model_variant"]
        by_sex, by_winter = (
            family.monthly and switch in variant
            for switch in (SEX_SWITCH, WINTER_SWITCH)
        )
        n_outcomes = len(family.outcomes)
        n_sexes = len(SEXES) if by_sex else 1
        self.n_months = (
            len(MONTHS) if family.monthly and family.period_switch in variant else 1
        )
        self.dau_ids = shard.herds["dau_id"]
        self.n_occasions = settings.get("n_occasions", len(MONTHS))
        self._choose_periods(
            shard.months("month"),
            shard.months("mark"),
            self.merges_years and not by_winter,
        )
        self._choose_years(shard, by_winter)
        levels = self._choose_levels()

        herd, cells = shard.rows("cells")
        counts = np.zeros((n_outcomes + 1, n_sexes, len(shard), len(levels)))
        period = np.searchsorted(self.periods, self._period_of(cells["month"]))
        for outcome, outcome_counts in enumerate(counts):
            np.add.at(
                outcome_counts,
                ((cells["sex"] - 1) % n_sexes, herd, period),
                cells[f"count_{outcome}"],
            )
        self.herd_counts = counts.sum(axis=(1, 3)).T
        self.at_risk = counts.sum(axis=0).swapaxes(0, 1)[..., self.calendar]
        features = np.empty((n_sexes + 1, *counts.shape[1:]))
        features[:-1] = np.eye(n_sexes)[..., None, None]
        features[-1][..., self.calendar] = np.nan_to_num(self.wsi)[..., None]

        fixed, herds, periods = self._describe(
            family, settings, n_sexes, np.isin(np.arange(len(shard)), herd), levels
        )

        # Eliminate the factor with more levels. Periods qualify only if uncoupled, unmerged and in a one-shard study.
        is_merged = periods["copies"][:, 0] > 1
        swapped = (
            settings["n_shards"] == 1
            and len(periods) > len(herds)
            and not (self.couples_periods or is_merged.any())
        )
        shared_effects, block_effects = (
            (herds, periods) if swapped else (periods, herds)
        )
        if swapped:
            counts, features = counts.mT, features.mT
        self.counts = counts[:-1].copy()
        self.trials = counts.sum(axis=0).copy()
        self.features = features.copy()
        self.unknowns = np.concatenate([fixed, shared_effects, block_effects]).ravel()
        self.n_shared = fixed.size + shared_effects.size
        self.cuts = [len(fixed), len(fixed) + len(shared_effects)]
        self.fixed_at, *factors = np.split(
            np.arange(self.unknowns.size).reshape(-1, n_outcomes), self.cuts
        )
        self.herd_at, self.period_at = factors if swapped else reversed(factors)
        self.copied_at = self.period_at[is_merged]
        self.swapped = swapped

    @classmethod
    def search_together(
        cls, fits: Sequence[tuple[Model, Search]], max_passes: int
    ) -> None:
        search_in_stacks(fits, max_passes)
        super().search_together(fits, max_passes)

    def as_cells(self) -> Cells:
        arrays = self.counts, self.trials, self.features[-1, 0]
        counts, trials, wsi = (array.mT if self.swapped else array for array in arrays)
        spans, strata = (
            np.zeros((len(self.n_deaths), *shape))
            for shape in (trials.shape[2:], trials.shape[:2])
        )
        return Cells(counts, trials, wsi, self.n_deaths.astype(float), spans, strata)

    def _choose_periods(
        self, months: np.ndarray, month_hashes: np.ndarray, allow_merge: bool
    ) -> None:
        """Group consecutive identical years and set their ``first_years``, ``copies`` and ``periods``."""
        years, year_idx = np.unique(months // len(MONTHS), return_inverse=True)
        year_hashes = np.zeros(len(years), np.int64)
        is_first = np.ones(len(years), bool)
        np.bitwise_xor.at(year_hashes, year_idx, month_hashes)
        if allow_merge and len(years) > MAX_SEPARATE_YEARS:
            is_first[1:] = (np.diff(years) > 1) | (year_hashes[1:] != year_hashes[:-1])
        self.first_years, self.copies = years[is_first], np.diff(
            np.flatnonzero(is_first), append=len(years)
        )
        self.periods = np.unique(self._period_of(months))

    def _period_of(self, months: np.ndarray) -> np.ndarray:
        year, month = np.divmod(months, len(MONTHS))
        first_year = self.first_years[
            np.searchsorted(self.first_years, year, "right") - 1
        ]
        return first_year * self.n_months + month * self.n_months // len(MONTHS)

    def _choose_years(self, shard: Shard, by_winter: bool) -> None:
        """Set the ``years`` to predict, the ``n_years`` each one covers, and ``wsi`` by herd and year."""
        start_years = self.first_years
        run_lengths = self.copies
        if by_winter:
            herd, winters = shard.rows("winters")
            in_range = (winters["yr"] >= start_years[0]) & (
                winters["yr"] <= start_years[-1]
            )
            start_years = np.union1d(start_years, winters["yr"][in_range])
            run_lengths = 1
        edges = np.union1d(start_years, start_years + run_lengths)
        self.years, self.n_years = edges[:-1], np.diff(edges)
        self.wsi = np.full((len(shard), len(self.years)), np.nan if by_winter else 0.0)
        if by_winter:
            self.wsi[
                herd[in_range], np.searchsorted(self.years, winters["yr"][in_range])
            ] = winters["wsi"][in_range]

    def _choose_levels(self) -> np.ndarray:
        """Return observed periods, then placeholder months, and set ``calendar`` to index them by year and month."""
        periods = self.years[:, None] * self.n_months + np.arange(self.n_months)
        is_unobserved = ~np.isin(periods, self.periods)
        placeholders, placeholder_idx = np.unique(
            periods[is_unobserved] % self.n_months, return_inverse=True
        )
        self.calendar = np.searchsorted(self.periods, periods)
        self.calendar[is_unobserved] = len(self.periods) + placeholder_idx
        return np.append(self.periods, placeholders)

    def _describe(
        self,
        family: RateFamily,
        settings: dict,
        n_sexes: int,
        has_herd: np.ndarray,
        levels: np.ndarray,
    ):
        """Set ``sds`` and return the fixed, herd and period effects, with one column per outcome."""
        n_outcomes = len(family.outcomes)
        n_months = self.n_months
        outcome = np.arange(n_outcomes)
        has_period = np.arange(len(levels)) < len(self.periods)
        year, month = np.divmod(levels[:, None], n_months)

        def build_term(
            name: str, n_levels: int, switch: str = "", **fields
        ) -> np.ndarray:
            fields |= {} if switch in settings["model_variant"] else DISABLED_EFFECT
            return unknowns(name, (n_levels, n_outcomes), outcome=outcome + 1, **fields)

        log_totals = np.log(np.array(settings["totals_by_outcome"]) + 0.5)
        intercepts = build_term(
            "mu", n_sexes, mean=family.intercept_means, tau=family.intercept_tau
        )
        intercepts["start"] = log_totals[:-1] - log_totals[-1]
        if n_sexes > 1:
            intercepts["sex"] = np.array(SEXES)[:, None]
            intercepts["reported"] = np.isin(intercepts["sex"], settings["sexes"])
        is_survival = outcome == 0
        slope_tau = np.where(is_survival, WINTER_SLOPE_TAU, DISABLED_EFFECT["tau"])
        slope = build_term(
            "wsi_eff", 1, WINTER_SWITCH, tau=slope_tau, reported=is_survival
        )
        herd_fields = {
            "dau_id": self.dau_ids[:, None],
            "pool": outcome,
            "reported": has_herd[:, None],
        }
        period_pool = (month + 1) * n_outcomes + outcome
        copies = np.ones_like(year)
        copies[has_period] = self.copies[
            np.searchsorted(self.first_years, year[has_period])
        ]
        period_fields = {
            "yr": year,
            "pool": period_pool,
            "reported": has_period[:, None],
            "copies": copies,
        }
        herds = build_term("dau_eff", len(has_herd), family.herd_switch, **herd_fields)
        periods = build_term(
            family.period_term, len(has_period), family.period_switch, **period_fields
        )
        period_sds = build_term(family.period_sd, n_months)
        if family.monthly:
            periods["mon"], period_sds["mon"] = (
                month + 1,
                np.arange(n_months)[:, None] + 1,
            )
        self.sds = np.concatenate([build_term("sd_dau", 1), period_sds]).ravel()
        return np.concatenate([intercepts, slope]), herds, periods

    def _logits(self, params: np.ndarray) -> np.ndarray:
        (n_fixed, n_levels), coefs = self.cuts, params.reshape(-1, len(self.counts)).T
        effects = (
            coefs[:, None, None, n_fixed:n_levels] + coefs[:, None, n_levels:, None]
        )
        return (coefs[:, :n_fixed] @ self.features.reshape(n_fixed, -1)).reshape(
            self.counts.shape
        ) + effects

    def derivatives(self, params: np.ndarray) -> Derivatives:
        return self._multinomial(self._logits(params), self.counts, self.trials)

    def _multinomial(
        self, logits: np.ndarray, counts: np.ndarray, trials: np.ndarray
    ) -> Derivatives:
        # Axes: f and g features, k and l outcomes, s sexes, b blocks, a levels of the other factor.
        (n_outcomes, _, n_blocks, _), (n_fixed, n_levels) = counts.shape, self.cuts
        design = self.features.reshape(n_fixed, -1)
        odds = np.exp(logits)
        normalizer = 1 + odds.sum(axis=0)
        rates = odds / normalizer
        expected = trials * rates
        residuals = counts - expected
        pooled = residuals.sum(axis=1)
        gradient = [
            residuals.reshape(n_outcomes, -1) @ design.T,
            pooled.sum(axis=1),
            pooled.sum(axis=2),
        ]

        weights = expected[:, None] * (
            np.eye(n_outcomes)[..., None, None, None] - rates
        )
        pooled_weights = weights.sum(axis=2)
        # Intercept features are one-hot by sex, and the winter index is the same for both sexes.
        wsi = self.features[-1, 0]
        weighted = (*np.moveaxis(weights, 2, 0), pooled_weights * wsi)
        by_level, by_block = (
            np.array([np.einsum(f"klba->{out}", w) for w in weighted])
            for out in ("kal", "bkl")
        )
        shared = np.zeros((n_levels, n_outcomes, n_levels, n_outcomes))
        np.einsum("akal->akl", shared)[:n_fixed] = by_level.sum(axis=2)
        wsi_cross = np.array([np.einsum("klba,ba->kl", w, wsi) for w in weighted])
        shared[:n_fixed, :, n_fixed - 1], shared[n_fixed - 1, :, :n_fixed] = (
            wsi_cross,
            wsi_cross.swapaxes(0, 1),
        )
        shared[:n_fixed, :, n_fixed:] = by_level
        shared[n_fixed:, :, :n_fixed] = shared[:n_fixed, :, n_fixed:].transpose(
            2, 3, 0, 1
        )
        np.einsum("akal->akl", shared)[n_fixed:] = np.einsum(
            "klba->akl", pooled_weights
        )
        cross = np.concatenate(
            [by_block.transpose(1, 2, 0, 3), pooled_weights.transpose(2, 0, 3, 1)],
            axis=2,
        )
        shared = shared.reshape(self.n_shared, -1)
        return Derivatives(
            np.vdot(counts, logits) - np.vdot(trials, np.log(normalizer)),
            np.concatenate(gradient, axis=1).T.ravel(),
            shared,
            cross.reshape(n_blocks, n_outcomes, -1),
            np.einsum("klba->bkl", pooled_weights),
            shared[self.copied_at[..., None], self.copied_at[:, None]],
        )

    def _terms_at(self, n_months: int) -> np.ndarray:
        """Return the indices of the ``Terms`` in the parameter vector."""
        n_outcomes = len(self.counts)
        indices = np.empty(
            (
                len(self.wsi),
                len(self.fixed_at) - 1,
                len(self.years),
                3 + n_months,
                n_outcomes,
            ),
            int,
        )
        indices[..., 0, :], indices[..., 1, :] = (
            self.fixed_at[:-1, None],
            self.fixed_at[-1],
        )
        indices[..., 2, :] = self.herd_at[:, None, None]
        indices[..., 3:, :] = self.period_at[self.calendar[:, :n_months]]
        return indices

    def _terms(self, search: Search, n_months: int) -> Terms:
        indices = self._terms_at(n_months)
        flat_idx = indices.reshape(*indices.shape[:3], -1)
        period_start = 3 * indices.shape[-1]
        # Only intercepts and herd effects vary within a year, so compute the period block once for all herds and sexes.
        covariance = np.empty((*flat_idx.shape, flat_idx.shape[-1]))
        covariance[..., period_start:, period_start:] = search.covariance(
            flat_idx[0, 0, :, period_start:]
        )
        base_cov = search.covariance_with_all(flat_idx[:, :, 0, :period_start])[
            :, :, None
        ]
        covariance[..., :period_start, :] = np.take_along_axis(
            base_cov, flat_idx[..., None, :], axis=-1
        )
        covariance[..., period_start:, :period_start] = covariance[
            ..., :period_start, period_start:
        ].mT
        return Terms(search.point[indices], covariance)

    def _predict(self, terms: Terms):
        """Return rates by herd, sex, year and month, log-rate gradients by logit, and a standard error function.

        The function applies the delta method to gradients by month and logit. Rates are NaN where a term is missing.
        """
        (*batch_shape, n_terms, n_outcomes), covariance = (
            terms.values.shape,
            terms.covariance,
        )
        design = np.ones((*batch_shape, n_terms - 3, n_terms))
        design[..., 0] = np.where(
            self.unknowns["reported"][self.fixed_at[:-1, :1, None]], 1, np.nan
        )
        design[..., 1], design[..., 3:] = self.wsi[:, None, :, None], np.eye(
            n_terms - 3
        )

        logits = np.insert(design @ terms.values, n_outcomes, 0, axis=-1)
        odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
        rates = odds / odds.sum(axis=-1, keepdims=True)

        def compute_se(gradients: np.ndarray) -> np.ndarray:
            term_gradients = (design.mT[..., None, :, :] @ gradients).reshape(
                *gradients.shape[:4], -1
            )
            return np.sqrt(
                np.abs((term_gradients @ covariance * term_gradients).sum(axis=-1))
            )

        return (
            rates,
            np.eye(n_outcomes + 1, n_outcomes) - rates[..., None, :-1],
            compute_se,
        )

    def _table(
        self, names: tuple[str, ...], estimates: np.ndarray, errors: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Build output columns from arrays indexed by herd, sex, year, month and quantity."""
        keys = np.ix_(self.dau_ids, SEXES, self.years, MONTHS[: self.n_occasions])
        columns = dict(
            zip(("dau_id", "sex", "yr", "mon"), keys), n_years=self.n_years[:, None]
        )
        for name, estimate, error in zip(
            names, np.moveaxis(estimates, -1, 0), np.moveaxis(errors, -1, 0)
        ):
            columns |= {name: estimate, f"{name}_se": error}
        return columns

    def monthly(self, search: Search) -> dict[str, np.ndarray]:
        rates, log_errors = self._by_period(self._terms(search, self.n_occasions))
        return self._table(FATES, rates, rates * log_errors)

    def monthly_by_year(self, search: Search) -> dict[str, np.ndarray]:
        """Return ``monthly`` as yearly arrays of ``n_months`` values, or one value if there are no month effects."""
        rates, log_errors = self._by_period(
            self._terms(search, min(self.n_months, self.n_occasions))
        )
        shape = len(self.dau_ids), len(SEXES), *rates.shape[2:]
        table = self._table(
            FATES,
            np.broadcast_to(rates, shape),
            np.broadcast_to(rates * log_errors, shape),
        )
        keys = {
            name: table[name][..., 0] for name in ("dau_id", "sex", "yr", "n_years")
        }
        return table | keys | {"n_months": np.array(self.n_occasions)}

    def _by_period(self, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
        """Return the rates from ``_predict`` and their standard errors on the log scale."""
        rates, log_gradients, _ = self._predict(terms)
        # Monthly logits are the year's base logits plus a month effect, so no covariance between months is needed.
        covariance = terms.covariance.reshape(
            *terms.values.shape, *terms.values.shape[-2:]
        )
        wsi = self.wsi[:, None]
        intercept, slope, herd = np.moveaxis(covariance, 3, 0)[:3]
        cross_cov = (intercept + wsi[..., None, None, None] * slope + herd).swapaxes(
            -3, -2
        )
        base_cov = (
            cross_cov[..., 0, :, :]
            + wsi[..., None, None] * cross_cov[..., 1, :, :]
            + cross_cov[..., 2, :, :]
        )
        month_cov = np.einsum("...mkml->...mkl", covariance) + cross_cov + cross_cov.mT
        logit_cov = base_cov[..., None, :, :] + month_cov[..., 3:, :, :]
        pairs = np.ndindex(logit_cov.shape[-2:])
        variances = sum(
            log_gradients[..., i] * log_gradients[..., j] * logit_cov[..., i, j, None]
            for i, j in pairs
        )
        return rates, np.sqrt(np.abs(variances))

    def annual(self, search: Search) -> dict[str, np.ndarray]:
        return self._annual(self._terms(search, self.n_occasions))

    def _annual(self, terms: Terms) -> dict[str, np.ndarray]:
        rates, log_gradients, compute_se = self._predict(terms)
        cum_survival = np.cumprod(
            np.insert(rates[..., :-1, :1], 0, 1, axis=-2), axis=-2
        )
        # Probability of each annual fate: surviving the final month, or dying of a given cause in a given month.
        fate_probs = cum_survival * rates
        fate_probs[..., :-1, 0] = 0
        annual = fate_probs.sum(axis=-2, keepdims=True)
        tail_probs = annual - fate_probs.cumsum(axis=-2)
        gradients = (
            fate_probs[..., None] * log_gradients
            + tail_probs[..., None] * log_gradients[..., :1, :]
        )
        return self._table(
            FATES, annual, compute_se(gradients.swapaxes(-3, -2))[..., None, :]
        )

    def composition(self, search: Search) -> dict[str, np.ndarray]:
        shares, log_gradients, compute_se = self._predict(self._terms(search, 1))
        # Express the three shares and the young:female and male:female ratios as products of powers of the shares.
        powers = np.array([[1, 0, 0], [0, 1, 0], [0, 0, 1], [1, -1, 0], [0, -1, 1]])
        values = np.exp(np.log(shares) @ powers.T)
        gradients = values[..., None] * (powers @ log_gradients)
        return self._table(
            (*SHARES, *RATIOS),
            values,
            compute_se(gradients.swapaxes(-3, -2))[..., None, :],
        )


class OpenDeathModel(RateModel):
    """Survival model that adds ln(1 - product of s) to the log-likelihood per interval-censored death of any cause.

    Locally, each term acts like a negative survivor count in each month of its spell, plus a curvature term along the
    gradient of the product. The curvature couples months but never herds. It can also make the posterior multimodal,
    causing the standard deviations to oscillate indefinitely, so they are frozen after ``sd_passes``.
    """

    sd_passes = 600

    def __init__(self, family: RateFamily, shard: Shard):
        self.herd, deaths = shard.rows("deaths")
        lengths = deaths["end"] - deaths["start"] + 1
        self.couples_periods = len(lengths) > 0
        super().__init__(family, shard)
        self.n_deaths = deaths["n_deaths"]
        self.spell = np.repeat(np.arange(len(lengths)), lengths)
        months = (
            deaths["start"][self.spell]
            + np.arange(len(self.spell))
            - np.searchsorted(self.spell, self.spell)
        )
        sexes = (deaths["sex"] - 1) % len(self.trials)
        self.cells = (
            sexes[self.spell],
            self.herd[self.spell],
            np.searchsorted(self.periods, self._period_of(months)),
        )

    def as_cells(self) -> Cells:
        cells, (sex, herd, period) = super().as_cells(), self.cells
        np.add.at(cells.spans, (self.spell, period), 1)
        cells.strata[self.spell, sex, herd] = 1
        return cells

    def derivatives(self, params: np.ndarray) -> Derivatives:
        if not self.couples_periods:
            return super().derivatives(params)
        logits = self._logits(params)
        odds = np.exp(logits[:, *self.cells])
        log_s = -np.log1p((1 + odds[1:].sum(axis=0)) / odds[0])
        survival_odds = 1 / np.expm1(-np.bincount(self.spell, log_s))

        survivors = np.zeros_like(self.trials)
        counts = self.counts.copy()
        np.add.at(survivors, self.cells, -(self.n_deaths * survival_odds)[self.spell])
        counts[0] += survivors
        derivs = self._multinomial(logits, counts, self.trials + survivors)
        known_loglik = np.vdot(self.counts, logits) - np.vdot(
            self.trials, np.log1p(np.exp(logits).sum(axis=0))
        )

        gradients = np.eye(len(odds))[0] - (odds / (1 + odds.sum(axis=0))).T
        curvatures = self.n_deaths * survival_odds * (1 + survival_odds)
        for start in range(0, len(curvatures), SPELL_BATCH_SIZE):
            self._add_curvatures(
                derivs,
                gradients,
                start,
                curvatures[start : start + SPELL_BATCH_SIZE, None],
            )
        return derivs._replace(
            value=known_loglik - self.n_deaths @ np.log1p(survival_odds)
        )

    def _add_curvatures(
        self,
        derivs: Derivatives,
        gradients: np.ndarray,
        start: int,
        curvatures: np.ndarray,
    ) -> None:
        """Add curvature terms in place for the spell batch at ``start``, given the monthly gradients of ln s."""
        (n_fixed, n_levels), herds = (
            self.cuts,
            self.herd[start : start + len(curvatures)],
        )
        months = slice(*np.searchsorted(self.spell, [start, start + len(curvatures)]))
        spells = self.spell[months] - start
        cells = [axis[months] for axis in self.cells]
        gradients = gradients[months]
        spell_grads = np.zeros((len(curvatures), n_levels, len(self.counts)))
        np.add.at(
            spell_grads[:, :n_fixed],
            spells,
            self.features[:, *cells].T[..., None] * gradients[:, None],
        )
        np.add.at(spell_grads, (spells, n_fixed + cells[-1]), gradients)
        herd_grads = spell_grads[:, n_fixed:].sum(axis=1)
        shared_grads = spell_grads.reshape(len(spell_grads), -1)
        np.add.at(
            derivs.cross,
            herds,
            (curvatures * herd_grads)[..., None] * shared_grads[:, None],
        )
        np.add.at(
            derivs.own,
            herds,
            (curvatures * herd_grads)[..., None] * herd_grads[:, None],
        )
        derivs.shared[:] += shared_grads.T @ (curvatures * shared_grads)


class SpellModel(Model):
    """Known-fate survival model with sex and winter effects, treating deaths as interval-censored within a spell."""

    tolerance = 1e-14
    n_shared = len(SEXES) + 1
    sds = unknowns("", 0)

    def __init__(self, shard: Shard):
        herd, segments = shard.rows("pieces")
        spell_keys = np.column_stack(
            [
                herd,
                segments["sex"],
                segments["died"],
                segments["start"],
                segments["end"],
            ]
        )
        _, first, self.spell = np.unique(
            spell_keys, axis=0, return_index=True, return_inverse=True
        )
        self.died = segments["died"][first]
        self.n_spells = segments["n_spells"][first]
        self.months = segments["months"]
        self.design = np.column_stack(
            [*(segments["sex"] == sex for sex in SEXES), segments["wsi"]]
        )
        (mean,) = KNOWN_FATE.intercept_means
        prior = {"start": mean, "mean": mean, "tau": KNOWN_FATE.intercept_tau}
        intercepts = unknowns(
            "mu",
            len(SEXES),
            sex=SEXES,
            reported=np.isin(SEXES, shard.settings["sexes"]),
            **prior,
        )
        self.unknowns = np.append(
            intercepts, unknowns("wsi_eff", 1, tau=WINTER_SLOPE_TAU)
        )

    def derivatives(self, params: np.ndarray) -> Derivatives:
        log_s = -np.logaddexp(0, -self.design @ params)
        risk = self.months * -np.expm1(log_s)
        log_survival = np.bincount(self.spell, self.months * log_s)
        grads = np.column_stack(
            [np.bincount(self.spell, risk * feature) for feature in self.design.T]
        )
        odds = np.where(self.died, 1 / np.expm1(-log_survival), 0)
        weight = self.n_spells * np.where(self.died, -odds, 1)
        loglik = self.n_spells @ np.where(self.died, -np.log1p(odds), log_survival)
        information = (
            self.design.T * (weight[self.spell] * risk * np.exp(log_s)) @ self.design
        )
        information += grads.T * (self.n_spells * odds * (1 + odds)) @ grads
        return Derivatives(
            loglik,
            weight @ grads,
            information,
            np.zeros((0, 1, self.n_shared)),
            np.zeros((0, 1, 1)),
        )
