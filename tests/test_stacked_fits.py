"""Test that batched survival and composition fits match the same fits run individually."""

import pytest

from herdstats import models
from herdstats.fitting import rate_model, stacks
from herdstats.fitting.shards import Shard
from tests.made_up_shards import assert_batched_matches_individual, rate_row


def make_study_models(
    model_cls: type, family: models.RateFamily, **settings
) -> list[rate_model.RateModel]:
    """Build model variants with and without each effect type, for studies of different sizes."""
    rows = (
        rate_row(family, variant, n_herds, **settings)
        for variant in family.variants[::3]
        for n_herds in (2, 3)
    )
    return [model_cls(family, Shard(row)) for row in rows]


@pytest.mark.parametrize(
    "family", models.SURVIVAL_FAMILIES, ids=lambda family: family.name
)
def test_batched_open_death_fits_match_individual_fits(monkeypatch, family):
    assert_batched_matches_individual(
        monkeypatch, make_study_models(rate_model.OpenDeathModel, family, n_spells=3)
    )


@pytest.mark.parametrize("options", [{}, {"held_sds": 0.2}, {"max_passes": 8}])
def test_batched_composition_fits_match_individual_fits(monkeypatch, options):
    assert_batched_matches_individual(
        monkeypatch,
        make_study_models(rate_model.RateModel, models.COMPOSITION),
        **options
    )


def test_study_months_are_read_as_arrays():
    shard = Shard(rate_row(models.COMPOSITION, models.COMPOSITION.variants[0], 1))
    assert (
        shard.months("month").tolist() == [12 * 2019, 12 * 2020, 12 * 2021]
        and "months" not in shard.settings
    )


def test_batched_multistate_fits_match_individual_fits(monkeypatch):
    assert_batched_matches_individual(
        monkeypatch, make_study_models(rate_model.RateModel, models.MULTISTATE)
    )


def test_batched_fits_with_mixed_season_lengths_match_individual_fits(monkeypatch):
    short_models, long_models = (
        make_study_models(rate_model.RateModel, models.MULTISTATE, n_occasions=length)
        for length in (1, 6)
    )
    assert_batched_matches_individual(monkeypatch, short_models + long_models)


def test_batched_known_fate_fits_match_individual_fits(monkeypatch):
    assert_batched_matches_individual(
        monkeypatch, make_study_models(rate_model.RateModel, models.KNOWN_FATE)
    )


def test_batching_collapses_herds_with_identical_rates(monkeypatch):
    herd_counts = set()
    original_derivatives = stacks._derivatives

    def derivatives_spy(cells: stacks.Cells, params):
        herd_counts.add(cells.wsi.shape[1])
        return original_derivatives(cells, params)

    monkeypatch.setattr(stacks, "_derivatives", derivatives_spy)
    shards = (
        Shard(rate_row(models.MULTISTATE, "feSex_mreTime_cSpace_nCov", n_herds))
        for n_herds in (2, 5, 9, 4)
    )
    assert_batched_matches_individual(
        monkeypatch,
        [rate_model.RateModel(models.MULTISTATE, shard) for shard in shards],
    )
    assert herd_counts == {1}
