"""Model inputs derived from the raw tables and shared by several jobs."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from herdstats.functions.calendar import MONTHS
from herdstats.models import RateFamily
from herdstats.operators import (
    exposure,
    harvest,
    histories,
    population,
    population_inputs,
    surveys,
    survival,
)
from herdstats.operators.distribution import split_by_group_size
from herdstats.operators.draws import ParameterSets
from herdstats.sources.tables import Tables
from herdstats.sources.workspace import checkpointed


class Inputs(Tables):
    """Source tables in a data directory, and the model inputs derived from them as lazy DataFrames.

    Years and months in collar histories are relative to ``year_start_month``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, year_start_month: int = 1):
        if year_start_month not in MONTHS:
            raise ValueError(f"A year cannot start in month {year_start_month}")
        super().__init__(spark, data_dir)
        self.year_start_month = year_start_month

    def keep(self, *names: str) -> Self:
        """Eagerly checkpoint the named inputs, in order, so a job can reuse them across actions."""
        for name in names:
            setattr(self, name, checkpointed(getattr(self, name)))
        return self

    def gather_tracks(self) -> Self:
        """Checkpoint the tracks and partition their exposure and spell counts by herd for downstream joins."""
        track_splits = split_by_group_size(
            self.keep("tracks").tracks,
            "dau_id",
            exposure.MAX_GATHERED_MONTHS,
            size("months"),
        )
        self.exposure = exposure.count_partitioned_by_herd(
            exposure.exposure_counts, *track_splits
        )
        self.spell_counts = exposure.count_partitioned_by_herd(
            exposure.spell_counts, *track_splits
        )
        return self

    @cached_property
    def unit_herds(self) -> DataFrame:
        return histories.unit_herds(self.game_units, self.herds)

    @cached_property
    def placed_animals(self) -> DataFrame:
        return histories.assign_herds(self.collar_animals, self.unit_herds)

    @cached_property
    def tracks(self) -> DataFrame:
        return histories.tracks(
            histories.sightings(self.collar_checks),
            self.placed_animals,
            self.year_start_month,
        )

    @cached_property
    def intervals(self) -> DataFrame:
        return histories.risk_intervals(self.tracks)

    @cached_property
    def exposure(self) -> DataFrame:
        return exposure.exposure_counts(self.tracks)

    @cached_property
    def spell_counts(self) -> DataFrame:
        return exposure.spell_counts(self.tracks)

    @cached_property
    def latest_surveys(self) -> DataFrame:
        return surveys.get_latest_revisions(self.herd_surveys)

    @cached_property
    def usable_surveys(self) -> DataFrame:
        return surveys.filter_well_formed(self.latest_surveys)

    @cached_property
    def composition(self) -> DataFrame:
        return surveys.composition_counts(self.usable_surveys, self.herds)

    @cached_property
    def harvest(self) -> DataFrame:
        return harvest.harvest_totals(
            harvest.accepted_reports(self.harvest_reports, self.unit_herds)
        )

    @cached_property
    def yearly_harvest(self) -> DataFrame:
        return harvest.yearly_harvest(
            harvest.accepted_reports(self.harvest_reports, self.unit_herds)
        )

    @cached_property
    def readiness(self) -> DataFrame:
        return population_inputs.check_herd_readiness(
            self.herds, self.yearly_harvest, self.rate_priors
        )

    @cached_property
    def parameter_sets(self) -> ParameterSets:
        return ParameterSets(self.model_runs, self.model_draws, self.herds)

    def yearly_rates(self, *families: RateFamily) -> DataFrame:
        return survival.yearly_rates(self.parameter_sets, self.winter_index, families)

    @cached_property
    def sized_years(self) -> DataFrame:
        """Population sizes per draw, herd and year, without vital rates."""
        return population.with_sizes(
            population.herd_years(self.parameter_sets), self.parameter_sets
        )

    @cached_property
    def rated_years(self) -> DataFrame:
        """Population sizes and vital rates per draw, herd and year."""
        return population.with_sizes(
            population.herd_years_with_rates(self.parameter_sets), self.parameter_sets
        )

    @cached_property
    def hunted_years(self) -> DataFrame:
        """``rated_years`` joined with the recorded harvest."""
        return population.with_harvest(self.rated_years, self.yearly_harvest)
