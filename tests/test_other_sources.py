"""Compare fits to analysts' matrices, sheets and age classes with dense models of independently aggregated cells."""

from collections import Counter
from datetime import date
from itertools import count, product

import numpy as np
import pandas as pd
from pytest import approx

from herdstats.plans import population, rate_fits, sheets
from herdstats.sources.exports import read_study
from tests.brute_force import DenseRates, annual_rates, fits_by_key, node, winters
from tests.support import read_tables, rows, table, write_tables
from tests.test_sheet_folders import V2_SHEET, write_sheet_folder


def as_cells(intervals: pd.DataFrame, family: str) -> pd.DataFrame:
    states = (1, 2, 3) if family == "ms" else (1, 2)
    cells = intervals.groupby(
        ["dau_id", "sex", "yr", "mon", "wsi"], dropna=False
    ).to_state
    return cells.agg(
        lambda x: [sum(x.clip(upper=states[-1]) == state) for state in states]
    ).reset_index(name="counts")


def assert_dense_fit(
    nodes: dict, family: str, variant: str, intervals: pd.DataFrame
) -> DenseRates:
    sds = {name: row["estimate"] for name, row in nodes.items() if row["se"] is None}
    dense = DenseRates(family, variant, as_cells(intervals, family)).solve(sds)
    assert set(nodes) == {*dense.nodes, *sds} and {
        row["n_intervals"] for row in nodes.values()
    } == {len(intervals)}
    assert [nodes[name]["estimate"] for name in dense.nodes] == approx(
        dense.mode, abs=1e-6
    )
    assert [nodes[name]["se"] ** 2 for name in dense.nodes] == approx(
        np.diag(dense.covariance), rel=1e-6
    )
    return dense


def test_fits_archived_sheets_by_study(spark, tiny, tmp_path):
    variant = "feSex_mreTime_dreSpace_wsi"
    fits = fits_by_key(
        sheets.sheets_to_fitted_survival(spark, tiny, str(tmp_path), [variant]),
        "model_family",
    )
    months = pd.read_parquet(tmp_path / "histories").sort_values(["yr", "mon"])
    follow_up_months = months[months.duplicated(["folder", "layout", "animal_tag"])]
    intervals = follow_up_months.assign(
        to_state=follow_up_months.state.fillna(1)
    ).merge(winters(tiny))
    for family in ("kf", "ms"):
        assert_dense_fit(fits[family,], family, variant, intervals)
        assert {row["n_deaths"] for row in fits[family,].values()} == {
            sum(intervals.to_state > 1)
        }


def test_fits_sheet_folder(spark, tmp_path):
    folder = write_tables(tmp_path / "tables", herds=[(1, 1)], game_units=[("east", 1)])
    options = {
        "variants": ["cSex_cTime_cSpace_nCov"],
        "path": write_sheet_folder(tmp_path / "in", sheet=V2_SHEET),
        "sex": "f",
    }
    fitted_df = sheets.sheets_to_fitted_survival(spark, folder, **options)
    assert set(rows(fitted_df, "model_family", "n_intervals", "n_deaths")) == {
        ("kf", 7, 3),
        ("ms", 7, 3),
    }


def test_fits_age_classes_separately_with_years_starting_in_october(spark, tiny):
    result = rate_fits.fit_age_class_rates(spark, tiny).withColumnsRenamed(
        {"mon_index": "mon", "age": "fitted_age"}
    )
    fits = fits_by_key(result, "fitted_age")
    animals = table(tiny, "collar_animals")[
        ["animal_id", "age_class", "captured_on"]
    ].dropna()
    months = table(tiny, "risk_intervals").merge(animals)
    months = months.assign(
        yr=months.yr - (months.mon < 10), mon=(months.mon - 10) % 12 + 1, wsi=0.0
    )
    years_since_capture = (
        months.yr - months.captured_on.map(lambda day: day.year - (day.month < 10))
    ).clip(lower=0)
    ages = (
        months.age_class.map({"yoy": 1, "juv": 2, "adult": 3}) + years_since_capture
    ).clip(upper=3)
    assert set(fits) == {(2,), (3,)}
    for (age,), nodes in fits.items():
        subset, annual = months[ages == age], {
            name: nodes.pop(name) for name in list(nodes) if name[0] in ("s", "h", "o")
        }
        dense = assert_dense_fit(nodes, "ms", rate_fits.AGE_CLASS_VARIANT, subset)
        expected = {}
        complete_years = subset[subset.groupby("yr").mon.transform("nunique") == 12]
        for dau, sex, yr in complete_years.groupby(["dau_id", "sex", "yr"]).groups:
            cell = {"dau_id": dau, "sex": sex, "yr": yr}
            rates = dense.predict(
                [cell | {"mon": mon} for mon in range(1, 13)], annual_rates
            )
            expected |= {
                node(fate, **cell): approx(rate, rel=1e-5)
                for fate, *rate in zip("sho", *rates)
            }
        assert (
            {name: [row["estimate"], row["se"]] for name, row in annual.items()}
            == expected
            != {}
        )


def test_exported_arrays_account_for_all_estimates_and_are_readable_by_study(
    spark, awkward, tmp_path
):
    arrays_df = population.export_population_inputs(spark, awkward, str(tmp_path))
    assert (
        rows(read_study(spark, str(tmp_path / "arrays"), 2))
        == rows(arrays_df.filter("study_id = 2"))
        != []
    )
    reason_counts = Counter(pd.read_parquet(tmp_path / "left_out_estimates").reason)
    n_exported = (
        pd.read_parquet(tmp_path / "dimensions")
        .query("array_name.str.endswith('dat')")
        .n_rows.sum()
    )
    assert set(reason_counts) == {"unusable", "no_ready_herd", "outside_years"}
    assert n_exported + reason_counts.total() == len(
        read_tables(awkward)["field_estimates"]
    )
