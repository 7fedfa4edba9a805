"""Vectorized Newton passes over many small survival or composition fits.

A pass over a few herds is dominated by NumPy call overhead, and the standard deviations (sds) need dozens of passes to
converge. Each task therefore pads similarly sized fits to a common shape and stacks them. A stack takes the same steps
as ``Search`` and falls back to it for special cases: a rejected step, curvature of the wrong sign, and the final pass.

Axes: b fits, k and l outcomes, s sexes, h herds, p periods, d spells. The *levels* are the intercepts, the winter
slope and, if the variant has them, the herd effects.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import compress
from typing import NamedTuple

import numpy as np

from herdstats.fitting.newton import (
    LONGEST_STEP,
    NEAR_MODE,
    SHORTEST_STEP,
    Model,
    Search,
    is_not_worse,
    update_sds,
)

# Cells per stack: large enough to amortize NumPy call overhead, and small enough to fit in the CPU cache.
STACK_CELLS = 40_000
# Fits with more herds and spells than this do not benefit from stacking, which inverts a matrix of that size.
MAX_STACKED_LEVELS = 128
# A stack is regrouped once its number of running searches has shrunk by this factor.
STACK_SHRINKAGE = 3


class Cells(NamedTuple):
    """Input data for one fit: ``counts`` has axes kshp, ``trials`` shp and ``wsi`` hp.

    For each spell, ``n_deaths`` is the number of open (interval-censored) deaths that end it, ``spans`` the months
    it covers in each period, and ``strata`` a one-hot encoding of its stratum over axes sh.
    """

    counts: np.ndarray
    trials: np.ndarray
    wsi: np.ndarray
    n_deaths: np.ndarray
    spans: np.ndarray
    strata: np.ndarray


class _Settings(NamedTuple):
    """Per-fit constants: parameter indices in the fit's model (``at``), priors and stopping criteria."""

    at: np.ndarray
    mean: np.ndarray
    tau: np.ndarray
    pool: np.ndarray
    reported: np.ndarray
    is_shared: np.ndarray
    tolerance: np.ndarray
    sd_passes: np.ndarray


class _Progress(NamedTuple):
    """The ``Search`` attributes updated by a vectorized pass."""

    point: np.ndarray
    step: np.ndarray
    sds: np.ndarray
    length: np.ndarray
    value: np.ndarray
    passes: np.ndarray


def _pad_and_stack(arrays: Sequence[np.ndarray], fill: int = 0) -> np.ndarray:
    stacked = np.full(
        (len(arrays), *np.max([array.shape for array in arrays], axis=0)),
        fill,
        arrays[0].dtype,
    )
    for slot, array in zip(stacked, arrays):
        slot[tuple(map(slice, array.shape))] = array
    return stacked


def _build_settings(model: Model, search: Search, at: np.ndarray) -> _Settings:
    padding = {"mean": 0.0, "tau": 1.0, "pool": -1, "reported": False}
    priors = (
        np.append(model.unknowns[name], fill)[at] for name, fill in padding.items()
    )
    return _Settings(
        at,
        *priors,
        at < model.n_shared,
        search.tolerance,
        model.sd_passes if search.learns_sds else 0,
    )


def _get_progress(search: Search, at: np.ndarray) -> _Progress:
    point, step = (np.append(values, 0)[at] for values in (search.point, search.step))
    return _Progress(
        point, step, search.sds, search.length, search.value, search.passes
    )


def _restore_progress(search: Search, at: np.ndarray, progress: _Progress) -> None:
    point_and_step = np.zeros((2, len(search.point) + 1))
    point_and_step[:, at] = progress.point, progress.step
    (search.point, search.step), search.sds = (
        point_and_step[:, :-1],
        progress.sds.copy(),
    )
    search.length, search.value, search.passes = (
        float(progress.length),
        float(progress.value),
        int(progress.passes),
    )


@lru_cache(maxsize=64)
def _design_matrix(n_sexes: int, n_herds: int) -> np.ndarray:
    """Build the design matrix that maps each stratum to its intercept and herd effect."""
    identity = np.eye(n_sexes + 1 + n_herds)
    return (identity[:n_sexes, None] + identity[n_sexes + 1 :]).reshape(
        -1, len(identity)
    )


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dot product of the flattened arrays for each fit."""
    return np.vecdot(left.reshape(len(left), -1), right.reshape(len(right), -1))


def _derivatives(cells: Cells, point: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the log-likelihoods, their gradients, and the level, cross and period blocks of the negative Hessians.

    The last array has one row per spell, whose outer product must be added to the negative Hessian.
    """
    counts, trials, wsi, n_deaths, spans, strata = cells
    n_fits, n_outcomes, n_sexes, n_herds, n_periods = counts.shape
    n_levels = point.shape[-1] - n_periods
    n_strata = n_sexes * n_herds
    has_winter = wsi.any()
    design = _design_matrix(n_sexes, n_herds)[:, :n_levels]

    logits = (point[..., :n_levels] @ design.T).reshape(*counts.shape[:-1], 1) + point[
        ..., None, None, n_levels:
    ]
    if has_winter:
        logits += (point[..., n_sexes, None, None] * wsi[:, None])[:, :, None]
    odds = np.exp(logits)
    normalizer = sum(odds.swapaxes(0, 1), 1)
    rates = odds / normalizer[:, None]
    log_likelihood = _dot(counts, logits) - _dot(trials, np.log(normalizer))

    spells = np.zeros((n_fits, 0, *point.shape[1:]))
    if n_deaths.size:
        strata = strata.reshape(n_fits, -1, n_strata)
        fit, (sex, herd) = np.arange(n_fits)[:, None], np.divmod(
            strata.argmax(axis=-1), n_herds
        )
        hazards = np.log1p((1 + odds[:, 1:].sum(axis=1)) / odds[:, 0])
        survival_odds = np.where(
            n_deaths > 0, 1 / np.expm1(np.vecdot(spans, hazards[fit, sex, herd])), 0
        )
        log_likelihood -= np.vecdot(n_deaths, np.log1p(survival_odds))
        survivors = (strata.mT * -(n_deaths * survival_odds)[:, None] @ spans).reshape(
            trials.shape
        )
        counts, trials = counts.copy(), trials + survivors
        counts[:, 0] += survivors
        weighted_spans = (
            np.sqrt(n_deaths * survival_odds * (1 + survival_odds))[..., None] * spans
        )
        by_period = (np.eye(n_outcomes, 1) - rates[fit, :, sex, herd]) * weighted_spans[
            :, :, None
        ]
        by_level = by_period.sum(axis=-1, keepdims=True) * (strata @ design)[:, :, None]
        by_level[..., n_sexes] = np.vecdot(by_period, wsi[fit, herd, None])
        spells = np.concatenate([by_level, by_period], axis=-1)

    expected = trials[:, None] * rates
    residuals = (counts - expected).reshape(n_fits, n_outcomes, n_strata, n_periods)
    tiled_wsi = np.tile(wsi, (1, n_sexes, 1))
    ones = np.ones(n_periods)
    gradient = np.concatenate(
        [residuals @ ones @ design, np.ones(n_strata) @ residuals], axis=-1
    )
    if has_winter:
        gradient[..., n_sexes] = np.vecdot(
            residuals.reshape(n_fits, n_outcomes, -1), tiled_wsi.reshape(n_fits, 1, -1)
        )

    level_block = np.empty((n_fits, n_outcomes, n_levels, n_outcomes, n_levels))
    cross_block = np.empty((n_fits, n_outcomes, n_levels, n_outcomes, n_periods))
    for i in range(n_outcomes):
        for j in range(i, n_outcomes):
            weights = (expected[:, i] * (float(i == j) - rates[:, j])).reshape(
                tiled_wsi.shape
            )
            level_terms = design.T * (weights @ ones)[:, None] @ design
            cross_terms = design.T @ weights
            if has_winter:
                weights *= tiled_wsi
                level_terms[:, n_sexes] = level_terms[..., n_sexes] = (
                    weights @ ones @ design
                )
                level_terms[:, n_sexes, n_sexes], cross_terms[:, n_sexes] = (
                    _dot(weights, tiled_wsi),
                    np.ones(n_strata) @ weights,
                )
            level_block[:, i, :, j] = level_block[:, j, :, i] = level_terms
            cross_block[:, i, :, j] = cross_block[:, j, :, i] = cross_terms
    period_blocks = cross_block[:, :, :n_sexes].sum(axis=2)
    size = n_outcomes * n_levels
    return (
        log_likelihood,
        gradient,
        level_block.reshape(n_fits, size, size),
        cross_block.reshape(n_fits, size, -1),
        period_blocks,
        spells,
    )


def _is_positive_definite(matrices: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positive definite matrices in a stack."""
    try:
        return np.isfinite(np.linalg.cholesky(matrices)[:, -1, -1])
    except np.linalg.LinAlgError:
        if len(matrices) == 1:
            return np.zeros(1, bool)
        return np.concatenate(
            [_is_positive_definite(half) for half in np.array_split(matrices, 2)]
        )


def _invert_matrices(matrices: np.ndarray) -> np.ndarray:
    """Invert a stack of matrices. If any is singular, return all NaN so the pass falls back to individual searches."""
    try:
        return np.linalg.inv(matrices)
    except np.linalg.LinAlgError:
        return np.full_like(matrices, np.nan)


def _invert_blocks(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Invert blocks (axes bklp) by Gauss-Jordan elimination, and flag fits whose blocks are all positive definite."""
    if blocks.shape[1] == 1:
        return 1 / blocks, (blocks > 0).all(axis=(1, 2, 3))
    inverse = blocks.copy()
    is_positive = np.ones(len(blocks), bool)
    for i in range(blocks.shape[1]):
        pivot = inverse[:, i, i, None].copy()
        column = inverse[:, :, i].copy()
        is_positive &= (pivot > 0).all(axis=(1, 2))
        row = inverse[:, i] / pivot
        inverse -= column[:, :, None] * row[:, None]
        inverse[:, i], inverse[:, :, i], inverse[:, i, i, None] = (
            row,
            -column / pivot,
            1 / pivot,
        )
    return inverse, is_positive


def _newton_steps(
    tau: np.ndarray, gradient: np.ndarray, *information: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each fit's Newton step, variances and whether its Hessian indicates a maximum, given prior precisions.

    Period effects are eliminated first. By the Woodbury identity, a spell that couples them acts as an extra level.
    """
    (level_block, cross_block, period_blocks, spells), (n_fits, n_outcomes, _) = (
        information,
        gradient.shape,
    )
    (size, n_effects), n_spells = cross_block.shape[1:], spells.shape[1]
    n_levels = size // n_outcomes
    np.einsum("bii->bi", level_block)[:] += tau[..., :n_levels].reshape(n_fits, size)
    np.einsum("bkkp->bkp", period_blocks)[:] += tau[..., n_levels:]
    level_grad, period_grad = (
        part.reshape(n_fits, -1, 1)
        for part in (gradient[..., :n_levels], gradient[..., n_levels:])
    )
    spell_factors = spells[..., :n_levels].reshape(n_fits, n_spells, size), spells[
        ..., n_levels:
    ].reshape(n_fits, n_spells, n_effects)

    if n_spells >= n_effects:
        period_matrix = np.einsum(
            "bklp,pq->bkplq", period_blocks, np.eye(period_blocks.shape[-1])
        ).reshape(n_fits, n_effects, n_effects)
        spell_matrix = np.concatenate(spell_factors, axis=-1)
        precision = (
            np.block([[level_block, cross_block], [cross_block.mT, period_matrix]])
            + spell_matrix.mT @ spell_matrix
        )
        covariance = _invert_matrices(precision)
        is_maximum = _is_positive_definite(precision)
        steps = np.split(
            covariance @ np.hstack([level_grad, period_grad]), [size], axis=1
        )
        variances = np.split(np.einsum("bii->bi", covariance), [size], axis=1)
    else:
        if n_spells:
            level_block = np.block(
                [
                    [level_block, spell_factors[0].mT],
                    [spell_factors[0], np.tile(-np.eye(n_spells), (n_fits, 1, 1))],
                ]
            )
            cross_block = np.hstack([cross_block, spell_factors[1]])
            level_grad = np.hstack([level_grad, np.zeros((n_fits, n_spells, 1))])
        inverse, is_maximum = _invert_blocks(period_blocks)
        by_outcome = cross_block.reshape(*cross_block.shape[:2], n_outcomes, -1)
        coupling = np.einsum("bikp,bklp->bilp", by_outcome, inverse).reshape(
            cross_block.shape
        )
        covariance = _invert_matrices(level_block - coupling @ cross_block.mT)
        # Only spells can make the log-likelihood non-concave.
        is_maximum &= (
            _is_positive_definite(covariance[:, :size, :size])
            if n_spells
            else covariance.diagonal(0, 1, 2).min(1) > 0
        )
        step = covariance @ (level_grad - coupling @ period_grad)
        uncoupled_step = np.einsum(
            "bklp,blp->bkp", inverse, gradient[..., n_levels:]
        ).reshape(period_grad.shape)
        steps = step[:, :size], uncoupled_step - coupling.mT @ step
        coupling_variance = np.einsum(
            "bij,bij->bj", covariance @ coupling, coupling
        ).reshape(n_fits, n_outcomes, -1)
        variances = (
            np.einsum("bii->bi", covariance)[:, :size],
            np.einsum("bkkp->bkp", inverse) + coupling_variance,
        )
    combined = (
        np.dstack([part.reshape(n_fits, n_outcomes, -1) for part in parts])
        for parts in (steps, variances)
    )
    return *combined, is_maximum


def _run_pass(
    cells: Cells, settings: _Settings, previous: _Progress, max_passes: int
) -> tuple[_Progress, np.ndarray]:
    """Run one vectorized pass. Return the new progress and a mask of the fits that need no fallback to ``Search``."""
    n_fits, n_pools = previous.sds.shape
    trial = previous.point + previous.length[:, None, None] * previous.step
    pools = settings.pool + 1 + (n_pools + 1) * np.arange(n_fits)[:, None, None]
    tau = settings.tau + np.column_stack([np.zeros(n_fits), previous.sds**-2]).take(
        pools
    )
    penalty_grad = tau * (trial - settings.mean)
    value, gradient, *information = _derivatives(cells, trial)
    value = value - (penalty_grad * (trial - settings.mean)).sum(axis=(1, 2)) / 2
    gradient = gradient - penalty_grad
    step, variances, is_maximum = _newton_steps(tau, gradient, *information)
    gain = (gradient * step).sum(axis=(1, 2)) / 2
    passes = previous.passes + 1
    length = LONGEST_STEP / np.abs(step * settings.is_shared).max(
        axis=(1, 2), initial=LONGEST_STEP
    )

    def sum_by_pool(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            pools.ravel(), values.ravel(), n_fits * (n_pools + 1)
        ).reshape(n_fits, -1)[:, 1:]

    sum_squares = sum_by_pool(((trial + step) ** 2 + variances) * settings.reported)
    sds, sds_changed = update_sds(
        previous.sds, sum_squares, sum_by_pool(settings.reported)
    )
    sds_changed &= (gain < NEAR_MODE) & (passes < settings.sd_passes)
    should_continue = (
        (sds_changed | (gain >= settings.tolerance))
        & (passes < max_passes)
        & (length >= SHORTEST_STEP)
    )
    is_accepted = (
        is_maximum
        & np.isfinite(value + gain)
        & is_not_worse(value, previous.value)
        & (previous.length > 0)
    )
    sds = np.where(sds_changed[:, None], sds, previous.sds)
    value = np.where(sds_changed, -np.inf, value)
    return (
        _Progress(trial, step, sds, length, value, passes),
        is_accepted & should_continue,
    )


def _has_herd_effects(model: Model) -> bool:
    return bool(model.unknowns["pool"][model.herd_at[0, 0]] >= 0)


def _pool_cells(model: Model) -> Cells:
    """Return a model's cells, summed over herds when they have identical rates (no herd or winter effects)."""
    cells = model.as_cells()
    if _has_herd_effects(model) or cells.wsi.any():
        return cells
    counts, trials = (
        part.sum(axis=-2, keepdims=True) for part in (cells.counts, cells.trials)
    )
    return Cells(
        counts,
        trials,
        cells.wsi[:1],
        cells.n_deaths,
        cells.spans,
        cells.strata.sum(axis=-1, keepdims=True),
    )


def _advance(fits: Sequence[tuple[Model, Search, Cells]], max_passes: int) -> None:
    """Run passes on a stack until few enough searches remain that they should be regrouped with other stacks."""
    (models, searches, data), regroup_threshold = (
        zip(*fits),
        len(fits) // STACK_SHRINKAGE,
    )
    cells = Cells(*map(_pad_and_stack, zip(*data)))
    herd_slice = slice(None if _has_herd_effects(models[0]) else 0)
    indices = zip(
        *(
            (model.fixed_at.T, model.herd_at[herd_slice].T, model.period_at.T)
            for model in models
        )
    )
    indices = np.dstack([_pad_and_stack(part, -1) for part in indices])
    settings = _Settings(
        *map(np.array, zip(*map(_build_settings, models, searches, indices)))
    )
    progress = _Progress(*map(np.array, zip(*map(_get_progress, searches, indices))))
    while len(fits) > regroup_threshold:
        with np.errstate(all="ignore"):
            previous, (progress, is_handled) = progress, _run_pass(
                cells, settings, progress, max_passes
            )
        for i in np.flatnonzero(~is_handled):
            model, search, _ = fits[i]
            _restore_progress(
                search, settings.at[i], _Progress(*(part[i] for part in previous))
            )
            search.decide(model, search.measure(model), max_passes)
            for part, value in zip(progress, _get_progress(search, settings.at[i])):
                part[i] = value
        is_running = np.array([not search.finished for _, search, _ in fits])
        if not is_running.all():
            fits = list(compress(fits, is_running))
            cells, settings, progress = (
                arrays._make(part[is_running] for part in arrays)
                for arrays in (cells, settings, progress)
            )
    for i, (_, search, _) in enumerate(fits):
        _restore_progress(
            search, settings.at[i], _Progress(*(part[i] for part in progress))
        )


def _is_stackable(model: Model) -> bool:
    n_levels = len(model.herd_at) + len(model.n_deaths)
    return (
        model.counts.size <= STACK_CELLS
        and n_levels <= MAX_STACKED_LEVELS
        and not len(model.copied_at)
    )


def _group_into_stacks(
    fits: Sequence[tuple[Model, Search, Cells]],
) -> Iterator[list[tuple[Model, Search, Cells]]]:
    """Yield groups of similarly sized fits with the same level types and numbers of outcomes, sexes and sds."""
    buckets = defaultdict(list)
    for model, search, cells in fits:
        size = (len(cells.wsi) + len(cells.n_deaths)).bit_length()
        buckets[
            model.fixed_at.shape, len(model.sds), _has_herd_effects(model), size
        ].append((model, search, cells))
    for bucket in buckets.values():
        stack, shape = [], 0
        for fit in sorted(
            bucket, key=lambda fit: (fit[2].wsi.any(), fit[2].counts.shape)
        ):
            shape = np.maximum(shape, fit[2].counts.shape)
            if stack and (len(stack) + 1) * shape.prod() > STACK_CELLS:
                yield stack
                stack, shape = [], fit[2].counts.shape
            stack.append(fit)
        yield stack


def search_in_stacks(fits: Sequence[tuple[Model, Search]], max_passes: int) -> None:
    """Run searches to completion for the single-shard rate models that are small enough to stack."""
    running = [
        (model, search, _pool_cells(model))
        for model, search in fits
        if _is_stackable(model)
    ]
    while running := [fit for fit in running if not fit[1].finished]:
        for stack in _group_into_stacks(running):
            _advance(stack, max_passes)
