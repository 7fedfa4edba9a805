"""Build monthly encounter histories, spells and risk intervals from collar checks.

Checks are shuffled once, after partial aggregation to each animal's distinct months and first death. The result is a
*track*: one row per animal, whose size depends on the number of months rather than the number of checks.
Histories, spells and intervals are all generated from tracks without another shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    first,
    get,
    lead,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from herdstats.functions.calendar import month_index, year_and_month, year_of
from herdstats.models import (
    ALIVE,
    DEAD_EARLIER,
    DEAD_OTHER,
    DEATH_STATUSES,
    HARVESTED,
    SEXES,
    STATUSES,
)
from herdstats.operators.distribution import (
    join_splittable,
    get_max_group_size,
    with_row_number,
    spread,
)

STRATUM = ("study_id", "dau_id", "sex")


def unit_herds(game_units: DataFrame, herds: DataFrame) -> DataFrame:
    """Map each game unit to its herd and study, dropping units without a herd."""
    return game_units.join(herds, "dau_id").select("unit_code", "dau_id", "study_id")


def assign_herds(animals: DataFrame, units: DataFrame) -> DataFrame:
    """Add the herd and study of each animal's capture unit, or nulls if ``unit_herds`` has no match."""
    return animals.join(units, "unit_code", "left")


def is_missing_sex() -> Column:
    return col("sex").isNull() | ~col("sex").isin(*SEXES)


def find_excluded_animals(assigned_animals: DataFrame) -> DataFrame:
    """Return the animals excluded from all models, with the exclusion reason."""
    reason = when(is_missing_sex(), "no_sex").when(col("study_id").isNull(), "no_herd")
    return assigned_animals.withColumn("reason", reason).filter(
        col("reason").isNotNull()
    )


def is_usable_check() -> Column:
    has_required_fields = col("animal_id").isNotNull() & col("checked_on").isNotNull()
    return has_required_fields & col("status").isin(*STATUSES)


def first_death() -> Column:
    """Return an aggregate expression for the date, ID and status of an animal's earliest dated death check."""
    is_death = col("status").isin(*DEATH_STATUSES) & col("checked_on").isNotNull()
    return F.min(when(is_death, struct("checked_on", "check_id", "status")))


def sightings(checks: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate valid checks by animal and ``group_cols`` into observed calendar ``months`` and the first ``death``."""
    return (
        checks.filter(is_usable_check())
        .groupBy("animal_id", *group_cols)
        .agg(
            collect_set(month_index("checked_on")).alias("months"),
            first_death().alias("death"),
        )
    )


def tracks(
    observations: DataFrame, assigned_animals: DataFrame, year_start_month: int = 1
) -> DataFrame:
    """Build one row per modelled animal with its sorted ``months`` up to any death, and its ``final_state``.

    All downstream ``yr`` and ``mon`` values are relative to ``year_start_month``.
    """
    died = col("death").isNotNull()
    observed = sort_array("months")
    up_to_death = F.slice(
        observed,
        1,
        array_position(observed, month_index("death.checked_on")).cast("int"),
    )
    months = when(died, up_to_death).otherwise(observed)
    if year_start_month != 1:
        months = transform(months, lambda month: month - (year_start_month - 1))
    state = (
        when(~died, ALIVE)
        .when(col("death.status") == HARVESTED, HARVESTED)
        .otherwise(DEAD_OTHER)
    )
    modelled = assigned_animals.filter(
        col("sex").isin(*SEXES) & col("study_id").isNotNull()
    )
    return (
        observations.join(modelled, "animal_id")
        .withColumns({"months": months, "final_state": state})
        .drop("death")
    )


def death_spell() -> Column:
    """Return the spell (``start``, ``end``) from a track's last live sighting to its death; null if either is absent."""
    has_spell = (col("final_state") != ALIVE) & (size("months") > 1)
    return when(
        has_spell,
        struct(
            (element_at("months", -2) + 1).alias("start"),
            array_max("months").alias("end"),
        ),
    )


def by_herd(animal_tracks: DataFrame) -> DataFrame:
    """Rebalance tracks by herd and sex so that monthly counts are partially aggregated before the next shuffle.

    Rebalancing splits a herd that is too large for one task, as long as no later step reuses the partition key.
    """
    return (
        animal_tracks.withColumn("_herd", xxhash64("dau_id", "sex"))
        .hint("rebalance", "_herd")
        .drop("_herd")
    )


def _steps(animal_tracks: DataFrame) -> DataFrame:
    """Explode tracks to one row per observed month ``end``, with ``start`` the month after the previous sighting."""
    position = col("at")
    return animal_tracks.select(
        "*", posexplode_outer("months").alias("at", "end")
    ).withColumns(
        {
            "start": coalesce(get("months", position - 1) + 1, col("end")),
            "end_state": when(
                position == size("months") - 1, col("final_state")
            ).otherwise(ALIVE),
        }
    )


def build_spells(animal_tracks: DataFrame) -> DataFrame:
    """Return one row per spell between consecutive sightings: month indexes ``start`` to ``end``, and ``end_state``."""
    return _steps(animal_tracks).filter(col("at") > 0).drop("at")


def explode_months(month_ranges: DataFrame) -> DataFrame:
    """Explode each range to one row per ``month`` from ``start`` to ``end``, adding ``yr`` and ``mon``."""
    months = month_ranges.withColumn("month", explode(sequence("start", "end")))
    return months.select("*", *year_and_month("month"))


def encounter_histories(animal_tracks: DataFrame) -> DataFrame:
    """Return one row per animal and tracked month, with multi-state and known-fate codes (null if unobserved)."""
    state = when(col("month") == col("end"), col("end_state"))
    return explode_months(_steps(animal_tracks)).select(
        "animal_id",
        "yr",
        "mon",
        *STRATUM,
        state.alias("state"),
        (state == ALIVE).cast("int").alias("alive"),
    )


def risk_intervals(animal_tracks: DataFrame) -> DataFrame:
    """Return one row per month an animal entered alive. Unobserved months are imputed as survived (``filled``)."""
    month = col("month")
    is_imputed = month < col("end")
    intervals = explode_months(build_spells(animal_tracks)).withColumns(
        {
            "to_state": when(is_imputed, ALIVE).otherwise(col("end_state")),
            "filled": is_imputed,
            "gap_months": month - col("start"),
            "month_no": month - get("months", 0),
        }
    )
    return intervals.drop("months", "final_state", "start", "end", "end_state")


def _study_spans(animal_tracks: DataFrame) -> DataFrame:
    return animal_tracks.groupBy("study_id").agg(
        F.min(array_min("months")).alias("start"),
        F.max(array_max("months")).alias("end"),
    )


def occasion_calendar(animal_tracks: DataFrame) -> DataFrame:
    """Number each study's months consecutively and count the animals tracked and observed in each."""
    monthly_counts = (
        explode_months(_steps(animal_tracks))
        .groupBy("study_id", "month")
        .agg(
            count("*").alias("n_followed"),
            count_if(col("month") == col("end")).alias("n_seen"),
        )
    )
    # Fill calendar gaps by extending each non-empty month's range up to the next non-empty month.
    window = Window.partitionBy("study_id").orderBy("start")
    month_ranges = monthly_counts.withColumnRenamed("month", "start").withColumns(
        {
            "opening": first("start").over(window),
            "end": coalesce(lead("start").over(window) - 1, "start"),
        }
    )
    has_animals = col("month") == col("start")
    return explode_months(month_ranges).select(
        "study_id",
        (col("month") - col("opening") + 1).alias("occ"),
        "yr",
        "mon",
        (col("yr") - year_of("opening") + 1).alias("yr_index"),
        *(
            when(has_animals, col(name)).otherwise(0).alias(name)
            for name in ("n_followed", "n_seen")
        ),
    )


def herd_index(herds: DataFrame) -> DataFrame:
    """Assign each herd a 1-based index within its study."""
    ids = herds.select("study_id", "dau_id")
    numbered = with_row_number(
        ids, ["study_id"], ["dau_id"], get_max_group_size(ids, ["study_id"])
    )
    return numbered.select(
        "study_id", "dau_id", col("position").cast("int").alias("dau_index")
    )


def encounter_matrix(animal_tracks: DataFrame, indexed_herds: DataFrame) -> DataFrame:
    """Return one row per animal with its consecutive indexes and its state on every occasion of its study."""
    animals = animal_tracks.select("animal_id", *STRATUM, "months", "final_state")
    numbered = with_row_number(
        animals, ["study_id"], ["animal_id"], get_max_group_size(animals, ["study_id"])
    )
    first_month = get("months", 0)
    last_month = element_at("months", -1)
    final_state = col("final_state")

    def get_state(month: Column) -> Column:
        return (
            when(month > last_month, when(final_state != ALIVE, DEAD_EARLIER))
            .when(month == last_month, final_state)
            .when((month >= first_month) & array_contains("months", month), ALIVE)
        )

    return (
        join_splittable(indexed_herds, _study_spans(animals), ["study_id"])
        .join(numbered, ["study_id", "dau_id"])
        .transform(spread, "animal_id")
        .select(
            "animal_id",
            "study_id",
            col("position").alias("ind"),
            "dau_index",
            "sex",
            (first_month - col("start") + 1).alias("first_occ"),
            (last_month - col("start") + 1).alias("last_occ"),
            transform(sequence("start", "end"), get_state).alias("eh"),
        )
    )


def is_valid_transition(
    from_state: Column, to_state: Column, elapsed_months: Column
) -> Column:
    """Check whether ``to_state`` is reachable from ``from_state`` in ``elapsed_months``.

    Death is irreversible, and is coded as ``HARVESTED`` or ``DEAD_OTHER`` for exactly one occasion.
    """
    valid_from_alive = to_state.isin(ALIVE, HARVESTED, DEAD_OTHER) | (
        (to_state == DEAD_EARLIER) & (elapsed_months > 1)
    )
    return when(from_state == ALIVE, valid_from_alive).otherwise(
        to_state == DEAD_EARLIER
    )
