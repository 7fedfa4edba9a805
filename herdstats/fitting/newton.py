"""Per-shard computations for finding a posterior mode with a distributed Newton method.

Parameters are either *shared* across a study or local (*own*) to one block, usually a herd. Blocks are coupled only
through the shared parameters. Each shard eliminates its local parameters and returns ``ShardSums``, whose size is
independent of its number of herds. Every shard then computes the same step from the aggregated sums.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from herdstats.models import MAX_SD

NO_INDEX = np.iinfo(np.int64).min
NODE_INDEXES = ("outcome", "dau_id", "yr", "mon", "age", "sex")

# A joint mode would drive the random-effect SDs to 0. Instead, each SD is updated to sqrt(mean(estimate^2 + se^2))
# over its effects (Breslow and Clayton 1993) until all relative changes are within a tolerance of just under 1%.
MIN_SD = 0.001
SD_TOLERANCE = 0.0095

# The remaining gain in log posterior below which a point is close enough to the mode to update the SDs.
NEAR_MODE = 0.01
BACKTRACK = 0.3
SHORTEST_STEP = 1e-10

# Shared parameters are on log or logit scales. A larger step could leave one stuck where its rate is negligible.
LONGEST_STEP = 1.5

# Parameter metadata: node, initial value, normal prior and bounds. If ``pool`` is set, the precision comes from that SD.
# A parameter that is not ``reported`` has no data and is excluded from output nodes and SD estimates. A shared
# parameter may represent several ``copies`` in consecutive years, which have the same data and hence the same mode.
_NODE_DEFAULTS = {"term": " " * 12, "copies": 1} | dict.fromkeys(NODE_INDEXES, NO_INDEX)
_NODE_DEFAULTS |= {
    "start": 0.0,
    "mean": 0.0,
    "tau": 0.0,
    "lower": -np.inf,
    "upper": np.inf,
    "pool": -1,
    "reported": True,
}
_DEFAULT_NODE = np.array(
    tuple(_NODE_DEFAULTS.values()),
    [(name, np.array(value).dtype) for name, value in _NODE_DEFAULTS.items()],
)


def unknowns(term: str, shape: int | tuple[int, ...], **fields) -> np.ndarray:
    """Build a structured array of parameter metadata. Fields are broadcast to ``shape``; None keeps the default."""
    params = np.full(shape, _DEFAULT_NODE)
    for name, value in {"term": term, **fields}.items():
        if value is not None:
            params[name] = value
    return params


class Derivatives(NamedTuple):
    """A log density, its gradient, and the shared, cross and local blocks of its negative Hessian.

    ``apart`` holds one information matrix per row of the model's ``copied_at``, for deviations between copies.
    """

    value: float
    gradient: np.ndarray
    shared: np.ndarray
    cross: np.ndarray
    own: np.ndarray
    apart: np.ndarray = np.zeros((0, 1, 1))


def node_rows(params: np.ndarray, **values: np.ndarray) -> dict[str, np.ndarray]:
    """Return the parameters' term, index and value columns, expanding copies into one row per year."""
    source_idx = np.repeat(np.arange(len(params)), params["copies"])
    columns = {name: params[name] for name in ("term", *NODE_INDEXES)} | values
    columns = {name: column[source_idx] for name, column in columns.items()}
    return columns | {
        "yr": columns["yr"]
        + np.arange(len(source_idx))
        - np.searchsorted(source_idx, source_idx)
    }


class Model(ABC):
    """A model variant on one shard's data. ``unknowns`` lists the shared parameters, then each block's local ones.

    Methods that take a finished search return the columns of the fit's output tables. A model with ``sd_sets`` is
    fitted once per row of it, and those methods receive all the searches. ``copied_at`` holds the indices of the
    parameters with copies, one row per group copied together. SDs are fixed after ``sd_passes`` passes.
    """

    unknowns: np.ndarray
    sds: np.ndarray
    n_shared: int
    tolerance: float
    sd_sets: np.ndarray | None = None
    copied_at: np.ndarray = np.zeros((0, 1), int)
    sd_passes: float = np.inf

    @abstractmethod
    def derivatives(self, point: np.ndarray) -> Derivatives:
        """Evaluate the shard's log density and derivatives at ``point``, excluding the priors in ``unknowns``."""

    @classmethod
    def search_together(
        cls, fits: Sequence[tuple["Model", "Search"]], max_passes: int
    ) -> None:
        """Run a batch of single-shard fits to completion. Subclasses may share computation across the batch."""
        for model, search in fits:
            while not search.finished:
                search.decide(model, search.measure(model), max_passes)

    @classmethod
    def search_most(
        cls, fits: Sequence[tuple["Model", "Search"]], max_passes: int
    ) -> None:
        """Like ``search_together``, but for a non-final batch: stragglers may be carried over to the next one."""
        cls.search_together(fits, max_passes)

    def footprint(self) -> float:
        """Estimate the model's memory usage in bytes, which limits the batch size."""
        return sum(
            value.nbytes
            for value in vars(self).values()
            if isinstance(value, np.ndarray)
        )

    def pull_to_mean(self, search: "Search") -> np.ndarray:
        """Return the gradient for one Newton step from the mode to the posterior mean; 0 applies no correction."""
        return np.zeros_like(search.point)

    def reported_nodes(self, search: "Search") -> tuple[np.ndarray, np.ndarray]:
        """Return the parameters and SDs this shard reports, and their mask. The lead shard reports the shared ones."""
        mask = np.append(
            self.unknowns["reported"] & search.speaks_for,
            (search.pool_sizes > 0) & search.is_lead,
        )
        return np.concatenate([self.unknowns, self.sds])[mask], mask

    def nodes(self, search: "Search") -> dict[str, np.ndarray]:
        """Return the reported nodes with their estimates and standard errors."""
        params, mask = self.reported_nodes(search)
        std_errors = np.append(np.sqrt(search.variances()), search.sds * np.nan)
        return node_rows(
            params,
            estimate=np.append(search.point, search.sds)[mask],
            se=std_errors[mask],
        )

    def pools(self, search: "Search") -> dict[str, np.ndarray]:
        """Return each SD in order, with the number of effects it pools across the study."""
        return {"sd": search.sds, "size": search.pool_sizes}

    def adequacy(self, search: "Search") -> dict[str, np.ndarray]:
        """Return the shard's contribution to the deviance at the mode and to the effective number of parameters."""
        effective_dof = (
            self.unknowns["copies"] - search.prior_precisions(self) * search.variances()
        )
        return {
            "deviance": -2 * self.derivatives(search.point).value,
            "n_effective": effective_dof @ search.speaks_for,
        }


class ShardSums(NamedTuple):
    """Partial aggregates summed across shards: the objective and the reduced Newton system for the shared parameters."""

    value: float
    own_gain: float
    gradient: np.ndarray
    information: np.ndarray
    pool_sizes: np.ndarray
    pool_moments: np.ndarray
    apart: np.ndarray


def _invert_information(information: np.ndarray) -> np.ndarray:
    """Invert a stack of matrices. Away from a mode, negative eigenvalues are flipped to ensure an ascent direction."""
    try:
        np.linalg.cholesky(information)
        return np.linalg.inv(information)
    except np.linalg.LinAlgError:
        scale = (
            np.maximum(np.abs(np.einsum("...ii->...i", information)), 1e-12)[..., None]
            ** -0.5
        )
        eigenvalues, eigenvectors = np.linalg.eigh(information * scale * scale.mT)
        eigenvectors = eigenvectors * scale
        return (
            eigenvectors
            / np.maximum(np.abs(eigenvalues), 1e-8)[..., None, :]
            @ eigenvectors.mT
        )


def _bounded_step(
    point: np.ndarray, gradient: np.ndarray, information: np.ndarray, bounds: np.ndarray
):
    """Return the covariance, Newton step, expected gain and free-parameter mask. Steps stop at active bounds."""
    curvature = np.abs(np.einsum("...ii->...i", information)) + 1e-300
    target = point + gradient / curvature
    free = (target > bounds["lower"]) & (target < bounds["upper"])
    if not free.all():
        active_diag = np.where(free, 0, curvature + gradient**2)
        information = information * free[..., None] * free[..., None, :] + active_diag[
            ..., None
        ] * np.eye(free.shape[-1])
        gradient = np.where(
            free,
            gradient,
            active_diag * (np.clip(target, bounds["lower"], bounds["upper"]) - point),
        )
    covariance = _invert_information(information)
    step = (covariance @ gradient[..., None])[..., 0]
    return covariance, step, np.vdot(gradient, step) / 2, free


def is_not_worse(
    value: np.ndarray | float, best: np.ndarray | float
) -> np.ndarray | bool:
    """Check whether a log density is at least ``best``, within floating-point tolerance."""
    return value >= best - 1e-11 * (1 + abs(best))


def update_sds(
    sds: np.ndarray, moment_sums: np.ndarray, pool_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return SDs re-estimated from their effects' summed second moments, and whether any on the last axis is unconverged."""
    updated_sds = np.clip(
        np.sqrt(np.divide(moment_sums, pool_sizes, out=sds**2, where=pool_sizes > 0)),
        MIN_SD,
        MAX_SD,
    )
    return (
        updated_sds,
        np.abs(updated_sds / sds - 1).max(axis=-1, initial=0) > SD_TOLERANCE,
    )


class Search:
    """Optimizer state for one shard. Call ``measure`` and ``decide`` alternately until ``finished`` is set.

    The lead shard contributes the shared parameters' priors. ``held_sds`` fixes the SDs, ``tolerance`` is the convergence
    threshold on the remaining log-posterior gain, and ``to_mean`` adds a final step from the mode towards the mean.
    """

    def __init__(
        self,
        model: Model,
        is_lead: bool,
        held_sds=None,
        start=None,
        tolerance=None,
        to_mean=False,
    ):
        self.is_lead = is_lead
        self.tolerance = tolerance or model.tolerance
        self.to_mean = bool(to_mean)
        self.speaks_for = (np.arange(len(model.unknowns)) >= model.n_shared) | is_lead
        self.learns_sds = held_sds is None
        self.sds = np.ones(len(model.sds)) * (
            1.0 if held_sds is None else np.asarray(held_sds)
        )
        self.point = np.array(model.unknowns["start"] if start is None else start)
        self.step = self.tilt = np.zeros_like(self.point)
        self.length = 1.0
        self.value = -np.inf
        self.passes = 0
        self.converged = self.finished = self.has_covariance = False

        pool_ids = np.where(model.unknowns["reported"], model.unknowns["pool"], -1)
        in_shared_pool = pool_ids[: model.n_shared] == np.arange(len(self.sds))[:, None]
        self.shared_pools = in_shared_pool * model.unknowns["copies"][: model.n_shared]
        local_pool_ids = pool_ids[model.n_shared :]
        self.own_pools = np.setdiff1d(model.unknowns["pool"][model.n_shared :], [-1])
        in_pool = local_pool_ids == self.own_pools[:, None]
        self.members = np.argsort(~in_pool, axis=1)[
            :, : in_pool.sum(axis=1).max(initial=0)
        ]
        self.is_member = np.take_along_axis(in_pool, self.members, axis=1)

    def next_point(self, model: Model) -> np.ndarray:
        return np.clip(
            self.point + self.length * self.step,
            model.unknowns["lower"],
            model.unknowns["upper"],
        )

    def prior_precisions(self, model: Model) -> np.ndarray:
        params = model.unknowns
        return (params["tau"] + np.append(self.sds**-2, 0)[params["pool"]]) * params[
            "copies"
        ]

    def is_worse(self, model: Model, trial: np.ndarray, value: float) -> bool:
        """Check whether a trial point can be rejected from the whole study's log density, without calling ``measure``."""
        deviation = trial - model.unknowns["mean"]
        return not is_not_worse(
            value - self.prior_precisions(model) * deviation @ deviation / 2, self.value
        )

    def measure(
        self, model: Model, derivatives: Derivatives | None = None
    ) -> ShardSums:
        """Evaluate ``next_point``, unless its derivatives are supplied, and eliminate the shard's local parameters."""
        params, n_shared = model.unknowns, model.n_shared
        self.trial = self.next_point(model)
        with np.errstate(all="ignore"):
            value, gradient, shared_info, cross_info, local_info, copy_info = (
                derivatives or model.derivatives(self.trial)
            )
        if not np.isfinite(
            value + gradient.sum() + shared_info.sum() + local_info.sum()
        ):
            value, gradient, shared_info, cross_info, local_info = np.nan, *map(
                np.zeros_like, (gradient, shared_info, cross_info, local_info)
            )
            copy_info = np.zeros_like(copy_info)

        tau = self.prior_precisions(model) * self.speaks_for
        penalty_gradient = tau * (self.trial - params["mean"])
        value -= penalty_gradient @ (self.trial - params["mean"]) / 2
        gradient = gradient - penalty_gradient + self.tilt
        local_shape = local_info.shape[:2]
        local_info = local_info.copy()
        np.einsum("bii->bi", local_info)[:] += tau[n_shared:].reshape(local_shape)

        trial, local_gradient, bounds = (
            array[n_shared:].reshape(local_shape)
            for array in (self.trial, gradient, params)
        )
        local_covariance, local_step, local_gain, free = _bounded_step(
            trial, local_gradient, local_info, bounds
        )
        cross_info = cross_info * free[..., None]
        coupling = (local_covariance @ cross_info).reshape(-1, n_shared)
        self.eliminated = local_covariance, local_step.ravel(), coupling

        # Each local effect is linear in (1, shared step), so its second moment is a quadratic form in that vector.
        moments = np.zeros(0)
        if self.learns_sds:
            coeffs = (
                np.column_stack([(trial + local_step).ravel(), -coupling])[self.members]
                * self.is_member[..., None]
            )
            moments = coeffs.mT @ coeffs
            variances = np.einsum("bii->bi", local_covariance).ravel()
            moments[:, 0, 0] += (variances[self.members] * self.is_member).sum(axis=1)
        schur_complement = (
            shared_info
            + np.diag(tau[:n_shared])
            - cross_info.reshape(-1, n_shared).T @ coupling
        )
        reduced_gradient = gradient[:n_shared] - local_gradient.ravel() @ coupling
        if len(copy_info):
            copy_info = copy_info + tau[model.copied_at][..., None] * np.eye(
                copy_info.shape[-1]
            )
        return ShardSums(
            value,
            local_gain,
            reduced_gradient,
            schur_complement,
            self.is_member.sum(axis=1),
            moments,
            copy_info,
        )

    def decide(self, model: Model, totals: ShardSums | None, max_passes: int) -> None:
        """Given the sums over all shards, either accept the trial point and compute the next step, or backtrack.

        ``totals`` may be None for a point already rejected by ``is_worse``.
        """
        self.passes += 1
        is_final_pass = self.length == 0
        if totals and is_not_worse(totals.value, self.value):
            self._accept(model, totals)
        else:
            self.length *= BACKTRACK
        self.finished = self.converged or is_final_pass
        if self.passes >= max_passes or self.length < SHORTEST_STEP:
            # Stop after one more pass at the best point so far, which is needed for its standard errors.
            self.length = 0.0

    def _accept(self, model: Model, totals: ShardSums) -> None:
        shared = slice(model.n_shared)
        self.point, self.value, self.has_covariance = (
            self.trial,
            float(totals.value),
            True,
        )
        self.own_covariance, local_step, coupling = self.eliminated
        self.shared_covariance, step, gain, free = _bounded_step(
            self.point[shared],
            totals.gradient,
            totals.information,
            model.unknowns[shared],
        )
        self.step, self.coupling = (
            np.concatenate([step, local_step - coupling @ step]),
            coupling * free,
        )
        self.length = LONGEST_STEP / np.abs(step).max(initial=LONGEST_STEP)
        self.pool_sizes = self.shared_pools.sum(axis=1)
        self.pool_sizes[self.own_pools] = totals.pool_sizes
        gain += totals.own_gain
        copied_idx, self.scatter = model.copied_at, np.zeros(
            self.shared_covariance.shape
        )
        if len(copied_idx):
            # The covariance above is for each parameter's mean over its copies. Each copy also varies around that mean.
            n_extra_copies = model.unknowns["copies"][copied_idx][..., None] - 1
            self.scatter[copied_idx[..., None], copied_idx[:, None]] = (
                n_extra_copies * np.linalg.inv(totals.apart)
            )

        if self.learns_sds and gain < NEAR_MODE and self.passes < model.sd_passes:
            variances = np.diag(self.shared_covariance) + np.diag(self.scatter)
            moment_sums = self.shared_pools @ (
                (self.point[shared] + step) ** 2 + variances
            )
            step_moments = np.outer(*[np.append(1, step)] * 2)
            step_moments[1:, 1:] += self.shared_covariance * free
            moment_sums[self.own_pools] = np.einsum(
                "gij,ij->g", totals.pool_moments, step_moments
            )
            updated_sds, sds_changed = update_sds(
                self.sds, moment_sums, self.pool_sizes
            )
            if sds_changed:
                self.sds, self.value = updated_sds, -np.inf
                return
        if gain < self.tolerance and self.to_mean:
            self.tilt = model.pull_to_mean(self)
            self.to_mean, self.learns_sds, self.value, self.tolerance = (
                False,
                False,
                -np.inf,
                np.inf,
            )
        elif gain < self.tolerance:
            self.converged, self.point = True, self.next_point(model)

    def _loadings(self) -> np.ndarray:
        return np.vstack([np.eye(len(self.shared_covariance)), -self.coupling])

    def variances(self) -> np.ndarray:
        """Return the diagonal of the inverse negative Hessian of the whole study's log posterior."""
        loadings = self._loadings()
        variance_from_shared = (loadings @ self.shared_covariance * loadings).sum(
            axis=1
        )
        return variance_from_shared + np.append(
            np.diag(self.scatter), np.einsum("bii->bi", self.own_covariance)
        )

    def own_parts(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return local parameters' covariances conditional on the shared parameters, and their loadings on them.

        ``indices`` must select the same number of parameters from each block it covers.
        """
        local_idx = indices - len(self.shared_covariance)
        block, offset = np.divmod(local_idx, self.own_covariance.shape[-1])
        blocks = np.unique(block)
        offset = offset.reshape(len(blocks), -1)
        return (
            self.own_covariance[
                blocks[:, None, None], offset[..., None], offset[:, None]
            ],
            -self.coupling[local_idx],
        )

    def covariance_with_all(self, indices: np.ndarray) -> np.ndarray:
        """Return the selected parameters' rows of the inverse negative Hessian, along a new trailing axis."""
        loadings = self._loadings()
        flat_idx = indices.ravel()
        n_shared = len(self.shared_covariance)
        rows = loadings[flat_idx] @ self.shared_covariance @ loadings.T
        block_size = self.own_covariance.shape[-1]
        local_rows = np.flatnonzero(flat_idx >= n_shared)
        shared_rows = np.flatnonzero(flat_idx < n_shared)
        block, offset = np.divmod(flat_idx[local_rows] - n_shared, block_size)
        rows[
            local_rows[:, None],
            n_shared + block[:, None] * block_size + np.arange(block_size),
        ] += self.own_covariance[block, offset]
        rows[shared_rows, :n_shared] += self.scatter[flat_idx[shared_rows]]
        return rows.reshape(*indices.shape, -1)

    def covariance(self, indices: np.ndarray) -> np.ndarray:
        """Return the submatrix of the inverse negative Hessian for the parameters on the last axis of ``indices``."""
        if indices.size * len(self.shared_covariance) > len(self.point) ** 2:
            # With this many overlapping selections, computing the full matrix is cheaper.
            return self.covariance(np.arange(len(self.point)))[
                indices[..., None], indices[..., None, :]
            ]
        loadings = self._loadings()[indices]
        block, offset = np.divmod(
            indices - loadings.shape[-1], self.own_covariance.shape[-1]
        )
        same_block = (block[..., None] == block[..., None, :]) & (block[..., None] >= 0)
        block_covariance = self.own_covariance[
            np.maximum(block, 0)[..., None], offset[..., None], offset[..., None, :]
        ]
        covariance = (
            loadings @ self.shared_covariance @ loadings.mT
            + block_covariance * same_block
        )
        if self.scatter.any():
            shared_idx = np.minimum(indices, len(self.scatter))
            covariance += np.pad(self.scatter, (0, 1))[
                shared_idx[..., None], shared_idx[..., None, :]
            ]
        return covariance
