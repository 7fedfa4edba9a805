"""Test fits with uncertain deaths and unobserved monthly states by marginalizing over all state paths."""

from collections import defaultdict
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when
from pytest import approx

from herdstats.fitting import rates
from herdstats.fitting.shards import extract_table
from herdstats.models import MULTISTATE
from herdstats.operators import histories
from herdstats.plans.inputs import Inputs
from herdstats.plans.rate_fits import fit_uncertain_deaths
from tests.brute_force import (
    DenseRates,
    fits_by_key,
    jacobian,
    softmax,
    updated_sds,
    winters,
)
from tests.support import assert_rows_equal, table, write_tables

ANY, DEAD = (1, 2, 3, 4), (2, 3, 4)
FULL_VARIANT = "feSex_mreTime_dreSpace_wsi"


def allowed_states(state, family: str) -> tuple[int, ...]:
    return (
        ANY
        if pd.isna(state)
        else DEAD if family == "kf" and state > 1 else (int(state),)
    )


def path_probabilities(
    monthly_rates: list, allowed_by_month: list[tuple]
) -> np.ndarray:
    """Compute monthly state probabilities by enumerating every allowed path from the alive state."""
    paths = {(1,): 1.0}
    for (s, h, o), states in zip(monthly_rates, allowed_by_month):
        transitions = {(1, 1): s, (1, 2): h, (1, 3): o, (2, 4): 1, (3, 4): 1, (4, 4): 1}
        paths = {
            (*p, state): w * transitions[p[-1], state]
            for p, w in paths.items()
            for state in states
            if (p[-1], state) in transitions
        }
    return sum(
        weight * np.eye(5)[list(path[1:]), 1:] for path, weight in paths.items()
    ) / sum(paths.values())


def assert_posterior_maximum(
    nodes: dict, family: str, variant: str, months: pd.DataFrame, sds_converged=True
) -> None:
    """Assert that the fit is the posterior mode, with the expected variances and SD convergence status.

    ``months`` must be in chronological order, with each row giving its ``history`` ID and ``allowed`` states.
    """
    dense = DenseRates(family, variant, months.assign(counts=0))
    sds = {name: row["estimate"] for name, row in nodes.items() if row["se"] is None}
    assert set(nodes) == {*dense.nodes, *sds}
    prior_means, prior_precisions = np.array(
        [dense._prior(name, sds) for name in dense.nodes]
    ).T
    history_ids = months.groupby("history").ngroup().to_numpy()
    steps = months.groupby("history").cumcount().to_numpy()
    state_masks = np.array([np.isin(ANY, states) for states in months.allowed])

    def gradient(params: np.ndarray) -> np.ndarray:
        perturbed = params + 1e-30j * np.eye(len(params))
        probs = softmax(np.moveaxis(dense.design @ perturbed.T, -1, 0))
        probs = probs if family == "ms" else np.insert(probs, 1, 0, axis=-1)
        forward_probs = np.tile(
            [1 + 0j, 0, 0, 0], (len(params), history_ids.max() + 1, 1)
        )
        for step_mask in (steps == i for i in range(steps.max() + 1)):
            prev_probs = forward_probs[:, history_ids[step_mask]]
            next_probs = np.concatenate(
                [
                    prev_probs[..., :1] * probs[:, step_mask],
                    prev_probs[..., 1:].sum(-1, keepdims=True),
                ],
                axis=-1,
            )
            forward_probs[:, history_ids[step_mask]] = (
                next_probs * state_masks[step_mask]
            )
        return np.log(forward_probs.sum(-1)).sum(-1).imag * 1e30 - prior_precisions * (
            params - prior_means
        )

    mode = np.array([nodes[name]["estimate"] for name in dense.nodes])
    variances = np.diag(np.linalg.inv(-jacobian(gradient, mode)))
    assert gradient(mode) == approx(0, abs=1e-5)
    assert [nodes[name]["se"] ** 2 for name in dense.nodes] == approx(
        variances, rel=1e-5
    )
    assert (
        updated_sds(dict(zip(dense.nodes, mode**2 + variances)))
        == approx(sds, rel=0.01)
    ) == sds_converged


@pytest.fixture(scope="module")
def hidden_deaths(tmp_path_factory) -> str:
    """Write input tables with deaths that follow observation gaps.

    Includes one male in a separate area whose history extends into a second year with no further observations.
    """
    encounter_histories = [
        [1, None, None, 4],
        [1, 1, 1, 1],
        [None, 1, None, 2, None],
        [1, None, 3],
        [1, None, 4],
        [1, 1, None],
    ]
    records = [
        (i % 2 + 1, 1, 1 + i % 3, i % 3 + len(eh), [0] * (i % 3) + eh)
        for i, eh in enumerate(encounter_histories * 2)
    ]
    records.append((3, 2, 1, 14, [1] + [None] * 13))
    return write_tables(
        tmp_path_factory.mktemp("hidden"),
        analyst_matrices=[
            (i, None, family, FULL_VARIANT, date(2020, 6, 1))
            for i, family in enumerate(("kf", "ms"))
        ],
        matrix_daus=[
            (matrix, dau, None, [0.3 * dau - 0.5, 1.0])
            for matrix, dau in product((0, 1), (1, 2, 3))
        ],
        matrix_rows=[
            (i, matrix, *record)
            for i, (matrix, record) in enumerate(product((0, 1), records))
        ],
    )


def test_fit_marginalizes_over_unknown_death_time_and_cause(spark, awkward, tmp_path):
    result = fit_uncertain_deaths(
        spark,
        awkward,
        str(tmp_path),
        variants=["cSex_cTime_dreSpace_nCov", FULL_VARIANT],
    )
    fits = fits_by_key(result, "study_id", "model_family", "model_variant")
    report = pd.read_parquet(tmp_path / "convergence").set_index(
        ["study_id", "model_family", "model_variant"]
    )
    assert (
        report.converged.tolist() == [True] * len(fits)
        and report.sds_settled.mean() > 0.8
    )

    deaths = (
        table(awkward, "collar_checks")
        .query("status in (0, 2, 3)")
        .dropna(subset="checked_on")
    )
    first_status = (
        deaths.sort_values(["checked_on", "check_id"])
        .groupby("animal_id")
        .status.first()
    )
    months = (
        table(awkward, "risk_intervals")
        .merge(winters(awkward), how="left")
        .sort_values(["yr", "mon"])
    )
    spells = months.groupby(
        [months.animal_id, months.yr * 12 + months.mon - months.gap_months]
    )
    months = months.assign(
        history=months.animal_id, fatal=spells.to_state.transform("max") > 1
    )
    months["unexplained"] = months.fatal & (months.animal_id.map(first_status) == 0)
    uncertain_counts = defaultdict(int)
    for (study, family, variant), nodes in fits.items():
        study_months = months[months.study_id == study]
        sds_converged = report.sds_settled[study, family, variant]
        uncertain_mask = (
            study_months.fatal if family == "kf" else study_months.unexplained
        )
        allowed = [
            (DEAD if state > 1 else ANY) if is_uncertain else (state,)
            for state, is_uncertain in zip(study_months.to_state, uncertain_mask)
        ]
        assert_posterior_maximum(
            nodes, family, variant, study_months.assign(allowed=allowed), sds_converged
        )
        death_months = study_months[study_months.to_state > 1]
        uncertain_counts[study] = (
            death_months.gap_months > 0
        ).sum(), death_months.unexplained.sum()
        assert {
            (row["n_gap_deaths"], row["n_unknown_cause"]) for row in nodes.values()
        } == {uncertain_counts[study]}
    assert (1, "ms", FULL_VARIANT) in fits and min(uncertain_counts[1]) > 0


def test_open_death_fit_is_invariant_to_shard_size(spark, awkward):
    inputs = Inputs(spark, awkward).keep("tracks")
    open_death = when(col("dau_id") != 12, histories.death_spell())
    tracks = inputs.tracks.filter("study_id = 1").withColumn("open_death", open_death)

    def fit_nodes(herds_per_shard: int):
        shards = rates.build_open_death_shards(
            tracks, MULTISTATE, inputs.herds, inputs.winter_index, herds_per_shard
        )
        fit_inputs = rates.with_variants(
            shards.withColumn("held_sds", lit(0.7)), MULTISTATE, [FULL_VARIANT]
        )
        return extract_table(
            rates.fit_rates(fit_inputs, MULTISTATE, ["nodes"]), [], "nodes"
        )

    assert_rows_equal(fit_nodes(1), fit_nodes(100), rel=1e-6, abs=1e-7)
