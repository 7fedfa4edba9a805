"""Synthetic study shards for tests, in the format that a task receives."""

from itertools import product

import numpy as np
import pyarrow as pa
from pytest import approx

from herdstats.fitting.newton import Model, Search
from herdstats.fitting.shards import MAX_PASSES
from herdstats.models import SEXES, RateFamily

YEARS = range(2019, 2022)


def rate_row(
    family: RateFamily, variant: str, n_herds: int, n_spells: int = 0, **settings
) -> pa.RecordBatch:
    """Build a shard with three years of counts and winter severity, and `n_spells` interval-censored deaths per herd."""
    rng = np.random.default_rng(n_herds)
    outcome_probs = [0.9, 0.1] if len(family.outcomes) == 1 else [0.8, 0.1, 0.1]
    n_months = settings.get("n_occasions", 12) if family.monthly else 1
    months = [12 * year + month for year, month in product(YEARS, range(n_months))]

    def make_cell(sex: int, month: int) -> dict:
        return {"sex": sex, "month": month} | {
            f"count_{i}": n for i, n in enumerate(rng.multinomial(20, outcome_probs))
        }

    def make_herd(dau_id: int) -> dict:
        starts = rng.choice(months[:-2], n_spells)
        deaths = [
            {"sex": rng.choice(SEXES), "start": start, "end": start + 2, "n_deaths": 1}
            for start in starts
        ]
        winters = [{"yr": year, "wsi": rng.normal()} for year in YEARS]
        cells = [make_cell(sex, month) for sex, month in product(SEXES, months)]
        return {"dau_id": dau_id, "cells": cells, "winters": winters} | (
            {"deaths": deaths} if deaths else {}
        )

    study = {
        "study_id": 1,
        "model_variant": variant,
        "n_shards": 1,
        "is_lead": True,
        "sexes": SEXES,
    }
    study |= {
        "months": [{"month": month, "mark": month} for month in months],
        "totals_by_outcome": outcome_probs,
    }
    return pa.RecordBatch.from_pylist(
        [study | settings | {"herds": list(map(make_herd, range(n_herds)))}]
    )


def run_search(model: Model, max_passes: int = MAX_PASSES, **options) -> Search:
    search = Search(model, is_lead=True, **options)
    while not search.finished:
        search.decide(model, search.measure(model), max_passes)
    return search


def assert_batched_matches_individual(
    monkeypatch, models: list[Model], max_passes: int = MAX_PASSES, **options
) -> None:
    """Assert that batched fits match individual fits in results and pass counts, with at most half the passes unbatched."""
    individual_searches = [run_search(model, max_passes, **options) for model in models]
    model_cls, unbatched_calls = type(models[0]), []
    derivatives = model_cls.derivatives
    monkeypatch.setattr(
        model_cls,
        "derivatives",
        lambda model, point: unbatched_calls.append(model) or derivatives(model, point),
    )
    batched_searches = [Search(model, is_lead=True, **options) for model in models]
    model_cls.search_together(list(zip(models, batched_searches)), max_passes)
    for actual, expected in zip(batched_searches, individual_searches):
        assert (actual.converged, actual.passes) == (
            expected.converged,
            expected.passes,
        )
        assert actual.point == approx(expected.point, rel=1e-7, abs=1e-9)
        assert actual.sds == approx(expected.sds, rel=1e-7)
        assert actual.variances() == approx(expected.variances(), rel=1e-6)
    assert (
        len(unbatched_calls) <= sum(search.passes for search in individual_searches) / 2
    )
