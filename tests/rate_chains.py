"""Vectorized Metropolis chains that give reference posteriors for a survival model with herd and month effects.

Under uniform priors on the standard deviations (SDs), an outcome observed in few months lets its level and all its SDs
grow together by a factor of hundreds. Single-site updates would never reach that region, so the sampler also uses
block updates that shift and rescale whole terms.
"""

import numpy as np
import pandas as pd

from herdstats.models import MAX_SD, RateFamily

FACTORS = {"dau_eff": "sd_dau", "month_eff": "sd_month"}


class RateChains:
    """Sampler over ``cells`` (``dau_id``, ``yr``, ``mon`` and counts). Each term has shape (outcome, chain, node)."""

    def __init__(self, family: RateFamily, cells: pd.DataFrame, n_chains: int):
        self.dice = np.random.default_rng(0)
        self.family = family
        self.counts = cells.filter(like="count_").to_numpy(float).T
        self.herds, herd_idx = np.unique(cells.dau_id, return_inverse=True)
        self.months, month_idx = np.unique(
            cells[["yr", "mon"]], axis=0, return_inverse=True
        )
        self.seasons, season_idx = np.unique(self.months[:, 1], return_inverse=True)
        self.node_of = {"dau_eff": herd_idx, "month_eff": month_idx}
        self.pool_of = {
            "dau_eff": np.zeros(len(self.herds), int),
            "month_eff": season_idx,
        }
        self.by_node, self.by_pool = (
            {term: np.eye(idx.max() + 1)[idx] for term, idx in lookup.items()}
            for lookup in (self.node_of, self.pool_of)
        )
        log_totals = np.log(self.counts.sum(axis=1) + 0.5)
        self.pooled = (log_totals[:-1] - log_totals[-1])[:, None, None]
        observed = self.counts @ self.by_node["month_eff"] > 0
        self.is_pinned = (observed[:-1] & (observed.sum(axis=0) > 1))[:, None]

        shape = len(self.pooled), n_chains
        self.state = {"mu": self.pooled + np.zeros((*shape, 1))}
        for term, sd in FACTORS.items():
            self.state[term] = self.dice.normal(
                0, 0.5, (*shape, len(self.pool_of[term]))
            )
            self.state[sd] = np.full((*shape, self.pool_of[term].max() + 1), 0.5)
        self.loglik = self._loglik(self.state)

    def _loglik(self, state: dict) -> np.ndarray:
        logits = state["mu"] + sum(
            state[term].take(idx, axis=-1) for term, idx in self.node_of.items()
        )
        shift = logits.max(axis=0, initial=0)
        log_norm = shift + np.log(
            np.exp(np.maximum(-shift, -50))
            + np.exp(np.maximum(logits - shift, -50)).sum(axis=0)
        )
        return (
            np.einsum("kcn,kn->cn", logits, self.counts[:-1])
            - self.counts.sum(axis=0) * log_norm
        )

    def _effect_priors(self, state: dict, term: str) -> np.ndarray:
        sds = state[FACTORS[term]][..., self.pool_of[term]]
        return np.where(
            sds > MAX_SD, -1e30, -((state[term] / sds) ** 2) / 2 - np.log(sds)
        ).sum(axis=0)

    def _log_prior(self, state: dict) -> np.ndarray:
        deviations = state["mu"][..., 0].T - self.family.intercept_means
        effects_log_prior = sum(
            self._effect_priors(state, term).sum(axis=1) for term in FACTORS
        )
        return (
            effects_log_prior
            - self.family.intercept_tau * (deviations**2).sum(axis=1) / 2
        )

    def _steps(
        self, template: np.ndarray, min_scale: float, max_scale: float
    ) -> np.ndarray:
        """Draw symmetric proposal steps with log-uniform scales, each applied to one outcome or equally to all."""
        n_outcomes, *shape = template.shape
        chosen = self.dice.integers(n_outcomes + 1, size=shape)
        steps = self.dice.normal(size=shape) * np.exp(
            self.dice.uniform(np.log(min_scale), np.log(max_scale), shape)
        )
        return steps * (
            (chosen == np.arange(n_outcomes)[:, None, None]) | (chosen == n_outcomes)
        )

    def _accept(
        self,
        proposal: dict,
        loglik: np.ndarray,
        log_ratio: np.ndarray,
        blocks: dict | None = None,
    ) -> None:
        """Accept or reject per chain and independent block; ``blocks`` maps cells and each term's nodes to blocks."""
        accepted = -self.dice.exponential(size=log_ratio.shape) < log_ratio
        for name, values in proposal.items():
            self.state[name] = np.where(
                accepted[:, blocks[name]] if blocks else accepted,
                values,
                self.state[name],
            )
        self.loglik = np.where(
            accepted[:, blocks["cells"]] if blocks else accepted, loglik, self.loglik
        )

    def _move_whole(
        self,
        proposal: dict,
        log_jacobian: np.ndarray | float = 0.0,
        same_logits: bool = False,
    ) -> None:
        loglik = self.loglik if same_logits else self._loglik(self.state | proposal)
        log_ratio = (
            (loglik - self.loglik).sum(axis=1)
            + self._log_prior(self.state | proposal)
            - self._log_prior(self.state)
        )
        self._accept(proposal, loglik, (log_ratio + log_jacobian)[:, None])

    def _move_effects(self, term: str) -> None:
        step_scale = self.state[FACTORS[term]].max(axis=0)[:, self.pool_of[term]]
        proposal = {
            term: self.state[term] + step_scale * self._steps(self.state[term], 0.05, 3)
        }
        loglik = self._loglik(self.state | proposal)
        log_ratio = self._effect_priors(
            self.state | proposal, term
        ) - self._effect_priors(self.state, term)
        log_ratio += (loglik - self.loglik) @ self.by_node[term]
        self._accept(
            proposal,
            loglik,
            log_ratio,
            {term: slice(None), "cells": self.node_of[term]},
        )

    def _move_pools(self, term: str, is_fixed: np.ndarray | bool = False) -> None:
        """Rescale each SD jointly with the effects not held fixed, then resample it conditional on its effects."""
        sd, pool_idx = FACTORS[term], self.pool_of[term]
        steps = self._steps(self.state[sd], 0.2, 3)
        effect_steps = np.where(is_fixed, 0, steps[..., pool_idx])
        proposal = {
            sd: self.state[sd] * np.exp(steps),
            term: self.state[term] * np.exp(effect_steps),
        }
        loglik = self._loglik(self.state | proposal)
        log_ratio = self._effect_priors(
            self.state | proposal, term
        ) - self._effect_priors(self.state, term)
        log_ratio += (loglik - self.loglik) @ self.by_node[term] + effect_steps.sum(
            axis=0
        )
        log_ratio = log_ratio @ self.by_pool[term] + steps.sum(axis=0)
        self._accept(
            proposal,
            loglik,
            log_ratio,
            {sd: slice(None), term: pool_idx, "cells": pool_idx[self.node_of[term]]},
        )

        sum_squares = self.state[term] ** 2 @ self.by_pool[term]
        sizes = np.bincount(pool_idx)
        current = self.state[sd]
        draw = np.sqrt(sum_squares / self.dice.chisquare(sizes, sum_squares.shape))
        self.state[sd] = np.where(
            (draw <= MAX_SD) & (self.dice.random(current.shape) < draw / current),
            draw,
            current,
        )

    def _trade(self, target: str, source: str) -> None:
        """Shift part of every logit from ``source`` to ``target``, rescaling the SDs with the size of their effects."""
        steps = self._steps(self.state["mu"], 0.03, 3)
        proposal = {
            target: self.state[target] + steps,
            source: self.state[source] - steps,
        }
        log_jacobian = 0.0
        for term in filter(FACTORS.get, (target, source)):
            ratios = np.sqrt(
                (proposal[term] ** 2 @ self.by_pool[term])
                / (self.state[term] ** 2 @ self.by_pool[term])
            )
            proposal[FACTORS[term]] = self.state[FACTORS[term]] * ratios
            log_jacobian += np.log(ratios).sum(axis=(0, 2))
        self._move_whole(proposal, log_jacobian, same_logits=True)

    def _stretch_level(self) -> None:
        """Rescale a level and all SDs, preserving the logits of months that are constrained by their counts."""
        state = self.state
        steps = self._steps(self.state["mu"], 0.1, 2)
        level = (
            state["mu"] + state["dau_eff"].mean(axis=-1, keepdims=True) - self.pooled
        )
        scales = np.exp(steps)
        shifts = np.expm1(steps) * level
        month_effects = np.where(
            self.is_pinned, state["month_eff"] - shifts, state["month_eff"] * scales
        )
        proposal = {"dau_eff": state["dau_eff"] + shifts, "month_eff": month_effects}
        proposal |= {sd: state[sd] * scales for sd in FACTORS.values()}
        n_scaled = 2 + len(self.seasons) + (~self.is_pinned).sum(axis=-1, keepdims=True)
        self._move_whole(proposal, (n_scaled * steps).sum(axis=(0, 2)))

    def _sweep(self, n_rescales: int) -> None:
        for term, is_fixed in (
            ("dau_eff", False),
            ("month_eff", False),
            ("month_eff", self.is_pinned),
        ):
            self._move_effects(term)
            self._move_pools(term, is_fixed)
        self._move_whole(
            {"mu": self.state["mu"] + self._steps(self.state["mu"], 0.1, 1)}
        )
        for terms in (("mu", "dau_eff"), ("mu", "month_eff"), ("dau_eff", "month_eff")):
            self._trade(*terms)
        for _ in range(n_rescales):
            self._stretch_level()

    def draws(self, n_sweeps: int, n_rescales: int = 1) -> dict[str, np.ndarray]:
        """Sample, discard the first half as burn-in, thin by five and concatenate the draws along the chain axis."""
        samples = []
        for sweep in range(n_sweeps):
            self._sweep(n_rescales)
            if 2 * sweep >= n_sweeps and sweep % 5 == 0:
                samples.append(dict(self.state))
        return {
            term: np.concatenate([state[term] for state in samples], axis=1)
            for term in self.state
        }

    def summary(self, draws: dict[str, np.ndarray]) -> pd.DataFrame:
        """Return the posterior mean and quantiles of every node."""
        indexes = {
            "dau_eff": {"dau_id": self.herds},
            "month_eff": {"yr": self.months[:, 0], "mon": self.months[:, 1]},
            "sd_month": {"mon": self.seasons},
        }
        return pd.concat(
            pd.DataFrame(
                np.quantile(samples, [0.025, 0.5, 0.975], axis=0).T,
                columns=["q025", "q50", "q975"],
            ).assign(
                mean=samples.mean(axis=0),
                term=term,
                outcome=outcome,
                **indexes.get(term, {})
            )
            for term, values in draws.items()
            for outcome, samples in enumerate(values, 1)
        )
