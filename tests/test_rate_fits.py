"""Test the survival and composition fits against dense, single-machine reference implementations."""

import tracemalloc
from collections import defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from herdstats.fitting import rates
from herdstats.fitting.newton import Search
from herdstats.fitting.rate_model import RateModel
from herdstats.fitting.rates import FIT_KEYS
from herdstats.fitting.shards import Shard, extract_table
from herdstats.models import COMPOSITION, KNOWN_FATE, MULTISTATE
from herdstats.operators import exposure
from herdstats.plans import rate_fits
from herdstats.plans.inputs import Inputs
from tests.brute_force import (
    DenseRates,
    annual_rates,
    load_family_cells,
    fits_by_key,
    hessian,
    jacobian,
    node,
    softmax,
    updated_sds,
    winters,
)
from tests.support import assert_rows_equal, make_dataframe, rows, table

JOBS = {
    KNOWN_FATE: rate_fits.fit_known_fate,
    MULTISTATE: rate_fits.fit_multistate,
    COMPOSITION: rate_fits.fit_composition,
}
FULL_VARIANT = "feSex_mreTime_dreSpace_wsi"
COUNTS_SCHEMA = "study_id bigint, dau_id bigint, sex int, yr int, mon int, count_0 bigint, count_1 bigint, sample_size bigint"


@pytest.fixture(params=["typical", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(
    scope="module",
    params=product(JOBS, ["tiny", "awkward"]),
    ids=lambda case: f"{case[0].name}-{case[1]}",
)
def fitted(request, spark, tmp_path_factory):
    family, dataset = request.param
    input_dir = request.getfixturevalue(dataset)
    output_dir = tmp_path_factory.mktemp("fit")
    return (
        family,
        input_dir,
        output_dir,
        fits_by_key(JOBS[family](spark, input_dir, str(output_dir)), *FIT_KEYS),
    )


def whole_year(row) -> list[dict]:
    return [
        {"dau_id": row.dau_id, "sex": row.sex, "yr": row.yr, "mon": mon, "wsi": row.wsi}
        for mon in range(1, 13)
    ]


def test_fits_every_variant_with_available_covariates_per_study(fitted):
    family, input_dir, output_dir, fits = fitted
    has_wsi = (
        load_family_cells(input_dir, family.name)
        .groupby("study_id")
        .wsi.agg(lambda wsi: wsi.notna().all())
    )
    requested = set(product(has_wsi.index, family.variants))
    assert set(fits) == {
        (study, variant)
        for study, variant in requested
        if has_wsi[study] or "wsi" not in variant
    }
    report = pd.read_parquet(output_dir / "convergence")
    assert len(report) == len(fits) and report.converged.all()
    if family.monthly:
        assert set(
            pd.read_parquet(output_dir / "skipped_fits").set_index(list(FIT_KEYS)).index
        ) == requested - set(fits)


def test_estimates_match_posterior_mode_at_converged_sds(fitted):
    family, input_dir, _, fits = fitted
    studies = load_family_cells(input_dir, family.name).groupby("study_id")
    for (study, variant), nodes in fits.items():
        cells = studies.get_group(study)
        sds = {
            name: row["estimate"] for name, row in nodes.items() if row["se"] is None
        }
        dense = DenseRates(family.name, variant, cells).solve(sds)
        assert set(nodes) == {*dense.nodes, *sds}
        assert [nodes[name]["estimate"] for name in dense.nodes] == approx(
            dense.mode, abs=1e-6
        )
        assert [nodes[name]["se"] ** 2 for name in dense.nodes] == approx(
            np.diag(dense.covariance), rel=1e-6
        )
        assert updated_sds(
            dict(zip(dense.nodes, dense.mode**2 + np.diag(dense.covariance)))
        ) == approx(sds, rel=0.01)
        size_col, count_col = (
            ("n_intervals", "at_risk") if family.monthly else ("n_surveys", "n_surveys")
        )
        assert {row[size_col] for row in nodes.values()} == {cells[count_col].sum()}


def test_sds_match_fixed_point_iteration_initialized_at_one(fitted):
    family, input_dir, _, fits = fitted
    variant = family.variants[-1]
    dense = DenseRates(
        family.name,
        variant,
        load_family_cells(input_dir, family.name).query("study_id == 1"),
    )
    actual_sds = {
        name: row["estimate"]
        for name, row in fits[1, variant].items()
        if row["se"] is None
    }
    sds, next_sds = {}, dict.fromkeys(actual_sds, 1.0)
    while next_sds != approx(sds, rel=0.0095):
        sds = next_sds
        dense.solve(sds)
        next_sds = updated_sds(
            dict(zip(dense.nodes, dense.mode**2 + np.diag(dense.covariance)))
        )
    assert actual_sds == approx(sds, rel=0.02)


def test_written_predictions_match_delta_method(fitted):
    family, input_dir, output_dir, fits = fitted
    variant = family.variants[-1]
    sds = defaultdict(
        lambda: 1.0, {name: row["estimate"] for name, row in fits[1, variant].items()}
    )
    cells = load_family_cells(input_dir, family.name).query("study_id == 1")

    def read_predictions(name: str) -> pd.DataFrame:
        predictions = pd.read_parquet(output_dir / name).query(
            f"study_id == 1 and model_variant == '{variant}'"
        )
        return (
            predictions.merge(winters(input_dir))
            if family.monthly
            else predictions.assign(sex=None, mon=None)
        )

    def assert_predictions_match(
        predictions: pd.DataFrame, row_to_cells, transform
    ) -> None:
        names = rates.predicted_quantities(family)
        for row in predictions.itertuples():
            values, std_errors = dense.predict(row_to_cells(row), transform)
            assert [getattr(row, name) for name in names] == approx(
                values[: len(names)], rel=1e-5
            )
            assert [getattr(row, f"{name}_se") for name in names] == approx(
                std_errors[: len(names)], rel=1e-5
            )

    # Zero-count cells add their effects to the dense model, constrained only by the prior.
    grid = read_predictions("monthly_rates" if family.monthly else "shares")
    n_herds = table(input_dir, "herds").study_id.eq(1).sum()
    n_years = cells.yr.max() - cells.yr.min() + 1
    assert len(grid) == n_herds * n_years * (24 if family.monthly else 1)
    empty_cells = grid.assign(counts=[[0] * (len(family.outcomes) + 1)] * len(grid))
    dense = DenseRates(family.name, variant, pd.concat([cells, empty_cells])).solve(sds)
    if family.monthly:
        assert_predictions_match(
            grid, lambda row: [row._asdict()], lambda months: months[0]
        )
        assert_predictions_match(
            read_predictions("annual_rates"), whole_year, annual_rates
        )
    else:
        assert_predictions_match(
            grid,
            lambda row: [row._asdict()],
            lambda shares: np.append(shares[0], shares[0, ::2] / shares[0, 1]),
        )


def test_intercept_only_fit_matches_hand_calculation(spark):
    shards = rates.build_rate_shards(
        make_dataframe(spark, COUNTS_SCHEMA, [(1, 1, 1, 2020, 1, 90, 10, 100)])
    )
    fits = rates.fit_rates(
        rates.with_variants(shards, KNOWN_FATE, ["cSex_cTime_cSpace_nCov"]),
        KNOWN_FATE,
        ["nodes"],
    )
    assert_rows_equal(
        extract_table(fits, [], "nodes").select("term", "estimate", "se"),
        [("mu", 2.129190, 0.308616)],
        abs=1e-6,
    )


@pytest.mark.parametrize("survived, died", [(500, 0), (0, 3), (10**12, 10**10)])
def test_extreme_counts_give_finite_estimates(spark, survived, died):
    cells = [
        (1, dau, 1, 2020, mon, survived, died, survived + died)
        for dau in (1, 2)
        for mon in (3, 4)
    ]
    fit_inputs = rates.with_variants(
        rates.build_rate_shards(make_dataframe(spark, COUNTS_SCHEMA, cells)), KNOWN_FATE
    )
    fits = extract_table(
        rates.fit_rates(fit_inputs, KNOWN_FATE, ["nodes"]),
        ["model_variant", "converged"],
        "nodes",
    ).toPandas()
    assert (
        fits.model_variant.nunique() == 8
        and fits.converged.all()
        and np.isfinite(fits.estimate).all()
    )


def test_multi_shard_fit_matches_single_shard_fit(spark, tiny):
    inputs = Inputs(spark, tiny).keep("exposure")

    def fit(herds_per_shard: int):
        counts = rates.survival_counts(inputs.exposure, MULTISTATE)
        shards = rates.build_rate_shards(
            counts, inputs.herds, inputs.winter_index, herds_per_shard
        )
        fixed_sd_shards = shards.selectExpr("*", "0.7D AS held_sds")
        fit_inputs = rates.with_variants(
            fixed_sd_shards, MULTISTATE, [FULL_VARIANT, "cSex_cTime_cSpace_nCov"]
        )
        return rates.fit_rates(fit_inputs, MULTISTATE, ["nodes", "annual"])

    multi_shard, single_shard = fit(1), fit(100)
    assert multi_shard.count() > single_shard.count() == 2
    for name in ("nodes", "annual"):
        assert_rows_equal(
            extract_table(multi_shard, FIT_KEYS, name),
            extract_table(single_shard, FIT_KEYS, name),
            abs=1e-7,
        )


def test_fit_with_month_effects_handles_mistyped_year(spark):
    shards = rates.build_rate_shards(
        make_dataframe(
            spark, COUNTS_SCHEMA, [(1, 1, 1, yr, 1, 9, 1, 10) for yr in (2020, 7020)]
        )
    )
    fit_inputs = rates.with_variants(
        shards.selectExpr("*", "0.5D AS held_sds"),
        KNOWN_FATE,
        ["cSex_mreTime_cSpace_nCov"],
    )
    assert (
        extract_table(rates.fit_rates(fit_inputs, KNOWN_FATE, ["annual"]), [], "annual")
        .dropna()
        .count()
        == 2 * 5001
    )


def test_mistyped_year_does_not_inflate_multi_shard_fit_size(spark):
    winter_index = make_dataframe(
        spark, "dau_id bigint, yr int, wsi double", [(1, 2022, -1.0)]
    )

    def fit(last_year: int, herds_per_shard: int):
        cells = [
            (1, dau, 1, yr, dau, 9, dau, 9 + dau)
            for dau in (1, 2, 3, 4)
            for yr in (2020, last_year)
        ]
        cell_wsi = make_dataframe(
            spark,
            "dau_id bigint, yr int, wsi double",
            [(cell[1], cell[3], cell[1] / 4) for cell in cells],
        )
        shards = rates.build_rate_shards(
            make_dataframe(spark, COUNTS_SCHEMA, cells),
            None,
            winter_index.union(cell_wsi),
            herds_per_shard,
        )
        fixed_sd_shards = shards.selectExpr("*", "0.5D AS held_sds")
        fit_inputs = rates.with_variants(
            fixed_sd_shards, KNOWN_FATE, [FULL_VARIANT, "cSex_mreTime_dreSpace_nCov"]
        )
        return rates.fit_rates(fit_inputs, KNOWN_FATE, ["annual"])

    multi_shard = fit(7020, 1)
    baseline = fit(2025, 100)
    assert (
        multi_shard.count() > 2
        and multi_shard.filter("size(point) > 30 OR size(annual) > 40").isEmpty()
    )
    annual = extract_table(multi_shard, FIT_KEYS, "annual")
    assert annual.count() == 2 * 4 * 2 * 5001
    assert_rows_equal(
        annual.filter("yr < 2025 OR yr = 7020").replace(7020, 2025),
        extract_table(baseline, FIT_KEYS, "annual"),
        abs=1e-7,
    )


def test_variants_are_ranked_by_dic(spark, fitted):
    family, input_dir, _, fits = fitted
    variants = [family.variants[0], family.variants[-1]]
    ranked = rate_fits.rank_fitted_variants(spark, input_dir, variants).toPandas()
    ranked = ranked.query(
        f"study_id == 1 and model_family == '{family.name}'"
    ).sort_values("place")
    assert (
        sorted(ranked.model_variant) == variants and ranked.dic.is_monotonic_increasing
    )
    relative_likelihood = np.exp((ranked.dic.min() - ranked.dic.to_numpy()) / 2)
    assert ranked.weight.to_numpy() == approx(
        relative_likelihood / relative_likelihood.sum()
    )
    for row in ranked.itertuples():
        sds = {
            name: node_row["estimate"]
            for name, node_row in fits[1, row.model_variant].items()
        }
        dense = DenseRates(
            family.name,
            row.model_variant,
            load_family_cells(input_dir, family.name).query("study_id == 1"),
        )
        deviance = (
            -2
            * (
                dense.counts * np.log(softmax(dense.design @ dense.solve(sds).mode))
            ).sum()
        )
        n_effective = np.trace(dense.covariance @ dense.data_information)
        assert (row.deviance, row.n_effective, row.dic) == approx(
            (deviance, n_effective, deviance + 2 * n_effective)
        )


def test_estimates_are_invariant_to_year_start_month(spark, awkward):
    variants = ["cSex_mreTime_cSpace_nCov"]
    effects = (
        rate_fits.fit_known_fate(
            spark, awkward, None, variants, start_month
        ).selectExpr(
            "study_id",
            "term",
            f"yr * 12 + mon + {start_month}",
            f"(mon + {start_month}) % 12",
            "estimate",
            "se",
        )
        for start_month in (1, 6)
    )
    assert_rows_equal(*effects, abs=1e-7)


def test_rejects_unknown_variants(spark, tiny):
    with pytest.raises(ValueError, match="tT_dD"):
        rate_fits.fit_known_fate(spark, tiny, variants=["tT_dD"])


def test_fitted_annual_rates(spark, folder):
    grid = table(folder, "stratum_grid").query("mon == 1").dropna()
    expected = []
    for study, cells in load_family_cells(folder, "ms").groupby("study_id"):
        if cells.wsi.notna().all():
            dense = DenseRates("ms", "feSex_wsi", cells).solve({})
            for row in grid[
                (grid.study_id == study) & grid.sex.isin(cells.sex)
            ].itertuples():
                predictions = zip("sho", *dense.predict(whole_year(row), annual_rates))
                expected += [
                    (row.dau_id, row.sex, row.yr, *prediction)
                    for prediction in predictions
                ]
    assert_rows_equal(rate_fits.fitted_annual_rates(spark, folder), expected, abs=1e-8)


def test_fitted_composition_ratios(spark, folder):
    herds, expected = table(folder, "herds"), []
    for study, cells in load_family_cells(folder, "comp").groupby("study_id"):
        surveyed_cells = {
            (row.dau_id, row.yr): row._asdict() for row in cells.itertuples()
        }
        empty_cell = {"sex": None, "mon": None, "counts": [0, 0, 0], "n_surveys": 0}
        herd_years = product(
            herds.dau_id[herds.study_id == study],
            range(cells.yr.min(), cells.yr.max() + 1),
        )
        grid = [
            surveyed_cells.get((dau, yr), empty_cell | {"dau_id": dau, "yr": yr})
            for dau, yr in herd_years
        ]
        dense = DenseRates("comp", "tT_dD", pd.DataFrame(grid)).solve(
            defaultdict(lambda: 0.2)
        )
        for cell in grid:
            for ratio_type, *ratio in zip(
                ("yf", "mf"),
                *dense.predict([cell], lambda shares: shares[0, ::2] / shares[0, 1]),
            ):
                expected.append(
                    (cell["dau_id"], cell["yr"], ratio_type, cell["n_surveys"], *ratio)
                )
    assert_rows_equal(
        rate_fits.fitted_composition_ratios(spark, folder), expected, abs=1e-8
    )


def test_rangewide_fit(spark, folder, tmp_path):
    cells = load_family_cells(folder, "kf").dropna(subset="wsi")
    dense = DenseRates("kf", FULL_VARIANT, cells).solve(defaultdict(lambda: 0.5))
    mode = defaultdict(float, zip(dense.nodes, dense.mode))
    expected = []
    annual_counts = cells.groupby(["dau_id", "sex", "yr", "wsi"], as_index=False)[
        ["at_risk", "survived"]
    ].sum()
    for row in annual_counts.itertuples():
        monthly_terms = [dense.terms(cell, 1) for cell in whole_year(row)]
        logits = np.array(
            [
                sum(mode[name] * value for name, value in terms.items())
                for terms in monthly_terms
            ]
        )
        expected.append(
            (
                row.dau_id,
                row.sex,
                row.yr,
                row.at_risk,
                row.survived,
                np.prod(1 / (1 + np.exp(-logits))),
            )
        )
    assert_rows_equal(
        rate_fits.fit_rangewide_survival(spark, folder, str(tmp_path)),
        expected,
        abs=1e-8,
    )
    assert pd.read_parquet(tmp_path / "convergence").converged.tolist() == [True]
    assert pd.read_parquet(tmp_path / "parameters").se.notna().sum() == len(dense.nodes)


def test_gap_fit_maximizes_posterior_over_whole_spells(spark, folder):
    fits = fits_by_key(rate_fits.fit_known_fate_gaps(spark, folder), "study_id")
    intervals = table(folder, "risk_intervals").merge(winters(folder), how="left")
    studies = {
        study: months
        for study, months in intervals.groupby("study_id")
        if months.wsi.notna().all()
    }
    assert set(fits) == {(study,) for study in studies}
    for study, months in studies.items():
        sexes = sorted(set(months.sex))
        design = np.column_stack([*(months.sex == sex for sex in sexes), months.wsi])
        spell_ids = months.groupby(
            [months.animal_id, months.yr * 12 + months.mon - months.gap_months]
        ).ngroup()
        died = np.bincount(spell_ids, months.to_state > 1) > 0

        def log_posterior(params: np.ndarray) -> float:
            log_survival = -np.bincount(spell_ids, np.log1p(np.exp(-design @ params)))
            log_prior = (
                -((params[:-1] - 1.5) ** 2).sum() / 2 - 0.001 * params[-1] ** 2 / 2
            )
            return (
                log_prior
                + log_survival[~died].sum()
                + np.log(1 - np.exp(log_survival[died])).sum()
            )

        nodes = [
            fits[study,].pop(name)
            for name in [*(node("mu", sex=sex) for sex in sexes), node("wsi_eff")]
        ]
        estimates = np.array([row["estimate"] for row in nodes])
        covariance = np.linalg.inv(-hessian(log_posterior, estimates, 1e-3))
        assert not fits[study,]
        assert covariance @ jacobian(log_posterior, estimates) == approx(0, abs=1e-7)
        assert [row["se"] ** 2 for row in nodes] == approx(
            np.diag(covariance), rel=1e-5
        )
        assert {row["n_gap_deaths"] for row in nodes} == {
            (died & (np.bincount(spell_ids) > 1)).sum()
        }


@pytest.mark.parametrize(
    "job, counts",
    [(rates.fit_spells, "spell_counts"), (rates.cross_validate, "exposure")],
)
def test_fixed_effect_fits_are_invariant_to_shard_size(
    spark, awkward, monkeypatch, job, counts
):
    monkeypatch.setattr("herdstats.fitting.shards.MAX_BROADCAST_NUMBERS", 0)
    inputs = Inputs(spark, awkward).keep(counts)
    multi_shard, single_shard = (
        job(getattr(inputs, counts), inputs.winter_index, size) for size in (1, 100)
    )
    assert_rows_equal(multi_shard, single_shard, abs=1e-7)


def test_leave_one_year_out_cross_validation(spark, folder):
    expected = []
    for study, cells in load_family_cells(folder, "kf").groupby("study_id"):
        annual_groups = cells.groupby(
            ["dau_id", "sex", "yr", "wsi"], as_index=False, dropna=False
        )
        cells = annual_groups[["survived", "at_risk"]].sum()
        cells["counts"] = list(zip(cells.survived, cells.at_risk - cells.survived))
        covariates = ["nCov", "wsi"] if cells.wsi.notna().all() else ["nCov"]
        folds = set(cells.yr) if cells.yr.nunique() > 1 else ()
        for sex, covariate, year in product(("cSex", "feSex"), covariates, folds):
            variant = f"{sex}_cTime_cSpace_{covariate}"
            holdout_mask = (cells.yr == year).to_numpy()
            dense = DenseRates("kf", variant, cells)
            survived, died = dense.counts[holdout_mask].T
            dense.counts[holdout_mask] = 0
            s = 1 / (1 + np.exp(-dense.design[holdout_mask, 0] @ dense.solve({}).mode))
            totals = int((survived + died).sum()), int(died.sum())
            loglik = survived @ np.log(s) + died @ np.log(1 - s)
            expected.append(
                (study, variant, year, *totals, (survived + died) @ (1 - s), loglik)
            )
    assert_rows_equal(
        rate_fits.cross_validate_known_fate(spark, folder), expected, rel=1e-7
    )


def test_unusable_checks_and_invalid_surveys_are_reported(spark, fitted):
    family, input_dir, output_dir, _ = fitted
    if family.monthly:
        checks = table(input_dir, "collar_checks")
        animals = (
            table(input_dir, "collar_animals")
            .merge(table(input_dir, "unit_herds"))
            .query("sex in (1, 2)")
        )
        is_usable = (
            checks.checked_on.notna()
            & checks.status.between(0, 3)
            & checks.animal_id.isin(animals.animal_id)
        )
        assert sorted(
            pd.read_parquet(output_dir / "unusable_checks").check_id
        ) == sorted(set(checks.check_id[~is_usable]))
    else:
        invalid = table(input_dir, "current_surveys").query("verdict != 'valid'")
        reported = rows(
            spark.read.parquet(str(output_dir / "invalid_surveys")),
            "survey_id",
            "verdict",
        )
        assert_rows_equal(reported, list(zip(invalid.survey_id, invalid.verdict)))


def make_cells_with_mistyped_year(spark, n_herds: int, year: int):
    """Build exposure counts for herds with one death each, plus one animal detected in 2021 and again in ``year``."""
    tracks = [
        (1, dau, 1 + dau % 2, [2020 * 12, 2021 * 12 + dau % 9], 2 + dau % 2)
        for dau in range(n_herds)
    ]
    tracks.append((1, 0, 1, [2021 * 12 + 3, year * 12 + 4], 1))
    schema = (
        "study_id bigint, dau_id bigint, sex int, months array<int>, final_state int"
    )
    return exposure.exposure_counts(make_dataframe(spark, schema, tracks))


@pytest.mark.parametrize("herds_per_shard, held", [(100, "NULL"), (2, "0.7D")])
def test_collapsing_identical_years_preserves_results(spark, herds_per_shard, held):
    variant = "feSex_mreTime_dreSpace_nCov"
    cells = make_cells_with_mistyped_year(spark, 4, 2054)
    shards = rates.build_rate_shards(
        rates.survival_counts(cells, MULTISTATE), herds_per_shard=herds_per_shard
    )
    fit_inputs = rates.with_variants(
        shards.selectExpr("*", f"double({held}) AS held_sds"), MULTISTATE, [variant]
    )
    fits = rates.fit_rates(fit_inputs, MULTISTATE, ["nodes", "annual"]).cache()
    (nodes,) = fits_by_key(extract_table(fits, [], "nodes")).values()
    assert len(fits.first().point) < len(nodes) / 5

    cells = cells.toPandas().assign(wsi=0.0)
    cells["counts"] = list(zip(cells.survived, cells.harvested, cells.other))
    sds = {name: row["estimate"] for name, row in nodes.items() if row["se"] is None}
    dense = DenseRates("ms", variant, cells).solve(sds)
    assert set(nodes) == {*dense.nodes, *sds}
    assert [nodes[name]["estimate"] for name in dense.nodes] == approx(
        dense.mode, abs=1e-6
    )
    assert [nodes[name]["se"] ** 2 for name in dense.nodes] == approx(
        np.diag(dense.covariance), rel=1e-6
    )
    if held == "NULL":
        assert updated_sds(
            dict(zip(dense.nodes, dense.mode**2 + np.diag(dense.covariance)))
        ) == approx(sds, rel=0.01)
    annual = extract_table(fits, [], "annual").toPandas().assign(wsi=0.0)
    assert len(annual) == 4 * 2 * 35
    for row in annual.query("yr in (2021, 2022, 2040)").itertuples():
        values, std_errors = dense.predict(whole_year(row), annual_rates)
        assert (row.s, row.h, row.s_se, row.h_se) == approx(
            (*values[:2], *std_errors[:2]), rel=1e-5
        )


def test_peak_memory_is_bounded_for_5000_year_history(spark):
    shards = rates.build_rate_shards(
        rates.survival_counts(
            make_cells_with_mistyped_year(spark, 1000, 7021), MULTISTATE
        )
    )
    lead_shard = rates.with_variants(
        shards, MULTISTATE, ["feSex_mreTime_dreSpace_nCov"]
    ).filter("is_lead AND n_shards > 1")
    (row,) = lead_shard.toArrow().combine_chunks().to_batches()
    tracemalloc.start()
    model = RateModel(MULTISTATE, Shard(row))
    search = Search(model, is_lead=True)
    search.decide(model, search.measure(model), max_passes=1)
    n_month_effects = (model.nodes(search)["term"] == "month_eff").sum()
    model.monthly(search)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        n_month_effects == 2 * (5001 * 12 + 4)
        and model.n_shared < 200
        and peak_bytes < 300e6
    )


@pytest.mark.parametrize("first_month, n_occasions", [(11, 6), (3, 1)])
def test_seasonal_fit_uses_only_in_season_occasions(
    spark, tiny, tmp_path, first_month, n_occasions
):
    variants = ["cSex_cTime_cSpace_nCov", "feSex_mreTime_dreSpace_nCov", FULL_VARIANT]
    result = rate_fits.fit_seasonal_survival(
        spark, tiny, str(tmp_path), first_month, n_occasions, variants=variants
    )
    fits = fits_by_key(
        result.withColumnRenamed("mon_index", "mon"), "model_family", "model_variant"
    )
    # The last winter extends into a year that has no winter severity index yet.
    skipped = set(pd.read_parquet(tmp_path / "skipped_fits").model_variant)
    assert skipped == ({FULL_VARIANT} if first_month == 11 else set())
    assert set(fits) == set(product(("kf", "ms"), set(variants) - skipped))
    assert set(pd.read_parquet(tmp_path / "monthly_rates").mon_index) == set(
        range(1, n_occasions + 1)
    )
    occasions = {
        (first_month + offset - 1) % 12 + 1: offset + 1 for offset in range(n_occasions)
    }
    for (family, variant), nodes in fits.items():
        cells = (
            load_family_cells(tiny, family)
            .query("mon in @occasions")
            .drop(columns="wsi")
        )
        cells = cells.assign(
            yr=cells.yr + (cells.mon > [*occasions][-1]), mon=cells.mon.map(occasions)
        )
        cells = cells.merge(winters(tiny), how="left")
        sds = {
            name: row["estimate"] for name, row in nodes.items() if row["se"] is None
        }
        dense = DenseRates(family, variant, cells).solve(sds)
        expected = dict(
            zip(dense.nodes, zip(dense.mode, np.diag(dense.covariance) ** 0.5))
        )
        for season in cells.drop_duplicates(["dau_id", "sex", "yr"]).itertuples():
            if (
                "cTime" in variant
                or cells.mon[cells.yr == season.yr].nunique() == n_occasions
            ):
                predictions = zip(
                    *dense.predict(whole_year(season)[:n_occasions], annual_rates)
                )
                for term, values in zip("sho" if family == "ms" else "s", predictions):
                    expected[
                        node(term, dau_id=season.dau_id, yr=season.yr, sex=season.sex)
                    ] = values
        assert set(nodes) == {*expected, *sds}
        assert {row["n_intervals"] for row in nodes.values()} == {cells.at_risk.sum()}
        for name, values in expected.items():
            assert (nodes[name]["estimate"], nodes[name]["se"]) == approx(
                values, rel=1e-5, abs=1e-6
            )
