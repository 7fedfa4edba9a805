"""Analyst-supplied parameter sets in long format: one row per run, draw and node.

A *node* is a term with its indexes. Models read nodes through pivots with a fixed number of columns, keyed
by herd or year where applicable, so row width and group size do not grow with the number of herds or draws.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from herdstats.functions.calendar import MONTHS, span
from herdstats.functions.numeric import finite
from herdstats.models import (
    CLASSES,
    FATES,
    HUNTED_CLASSES,
    MULTISTATE,
    SEXES,
    VITAL_EFFECTS,
)
from herdstats.operators.distribution import (
    broadcast_if_small,
    get_max_group_size,
    spread,
)
from herdstats.sources.workspace import scratch_table, run_concurrently

DRAW = ("run_id", "draw")
NODE = ("term", "outcome", "dau_id", "yr", "mon", "age", "sex")
RUN_SETTINGS = ("study_id", "model_family", "model_variant", "first_yr", "last_yr")

# Maximum draws, across all runs of a study, for which a herd is evaluated in a single task.
MAX_COLOCATED_DRAWS = 10_000


class Node(NamedTuple):
    """A node identifier, excluding herd and year. Omitted indexes must be null in the data."""

    term: str
    outcome: int | None = None
    mon: int | None = None
    age: int | None = None
    sex: int | None = None

    @property
    def label(self) -> str:
        return "_".join(map(str, self)).lower()

    def value(self) -> Column:
        """Return an aggregate expression that extracts this node's value from a group."""
        # String comparison is the most expensive, so the term predicate goes last.
        predicates = (
            f"{name} <=> {'null' if val is None else repr(val)}"
            for name, val in reversed(self._asdict().items())
        )
        return expr(
            f"max(val) FILTER (WHERE val IS NOT NULL AND {' AND '.join(predicates)})"
        )


def is_switch_enabled(switch: str) -> Column:
    return col("model_variant").contains(switch)


def effect_if(switch: str, effect_col: str) -> Column:
    """Return the effect if the variant enables ``switch``, or 0 if it is disabled or the draw has no value for it."""
    return coalesce(when(is_switch_enabled(switch), col(effect_col)), lit(0.0))


def explode_years(rows: DataFrame) -> DataFrame:
    return rows.withColumn("yr", explode(span("first_yr", "last_yr")))


def get_max_draws(draws: DataFrame) -> int:
    """Return an upper bound on the number of draws per run, scanning only the ``draw`` column."""
    min_draw, max_draw = draws.agg(F.min("draw"), F.max("draw")).first()
    return 0 if min_draw is None else max_draw - min_draw + 1


def _model_nodes() -> dict[tuple[str, ...], list[Node]]:
    """Return all nodes used by the models, grouped by whether ``dau_id``, ``yr``, both or neither index them."""
    outcomes = MULTISTATE.outcomes
    vital_effects = [Node(effect.term, sex=effect.sex) for effect in VITAL_EFFECTS]
    baselines = [
        Node("base", k + 1, age=age, sex=sex)
        for k in range(len(FATES))
        for age, sex in HUNTED_CLASSES
    ]
    intercepts = [Node("mu", k, sex=sex) for k in outcomes for sex in (None, *SEXES)]
    month_effects = [Node("month_eff", k, mon) for k in outcomes for mon in MONTHS]
    return {
        (): [*intercepts, Node("wsi_eff", 1), Node("r_mu"), *baselines],
        ("dau_id",): [*(Node("dau_eff", k) for k in outcomes), *vital_effects],
        ("yr",): [
            *month_effects,
            *(Node("yr_eff", k) for k in outcomes),
            *vital_effects,
        ],
        ("dau_id", "yr"): [Node("n", age=age, sex=sex) for age, sex in CLASSES],
    }


def _is_at_level(keys: Sequence[str]) -> Column:
    herd_filter, year_filter = (
        col(name).isNotNull() if name in keys else col(name).isNull()
        for name in ("dau_id", "yr")
    )
    return herd_filter & year_filter


@dataclass(frozen=True, eq=False)
class ParameterSets:
    """DataFrames with the ``model_runs`` and ``model_draws`` schemas, plus the ``herds`` of the runs' studies.

    If ``gather_herds`` is set, all draws of a herd are colocated in one task for the join with its observations.
    """

    runs: DataFrame
    draws: DataFrame
    herds: DataFrame
    pivots: Mapping[tuple[str, ...], DataFrame] | None = None
    gather_herds: bool = False

    def runs_of(self, families: Sequence[str]) -> DataFrame:
        return self.runs.filter(col("model_family").isin(*families)).select(
            "run_id", *RUN_SETTINGS
        )

    def pivot(self, keys: Sequence[str], nodes: Mapping[str, Node]) -> DataFrame:
        """Pivot to one column per node and one row per draw and ``keys``. With no keys, every draw has a row."""
        if self.pivots:
            columns = (col(node.label).alias(name) for name, node in nodes.items())
            return self.pivots[tuple(keys)].select(*DRAW, *keys, *columns)
        if not nodes:
            return self.draws.select(*DRAW, *keys).distinct()
        rows = self.draws.withColumn("val", when(_is_at_level(keys), finite("val")))
        if keys:
            rows = rows.filter(
                col("term").isin(sorted({node.term for node in nodes.values()}))
                & _is_at_level(keys)
            )
        return rows.groupBy(*DRAW, *keys).agg(
            *(node.value().alias(name) for name, node in nodes.items())
        )

    def pivoted(self) -> Self:
        """Return a copy with all pivots materialised in three scans, for jobs that evaluate several models."""
        levels = {
            keys: {node.label: node for node in nodes}
            for keys, nodes in _model_nodes().items()
        }
        herd_keys = ("dau_id",)
        year_keys = ("yr",)
        herd_year_keys = ("dau_id", "yr")
        effects = (
            self.draws.filter(_is_at_level(herd_keys) | _is_at_level(year_keys))
            .withColumn("val", finite("val"))
            .groupBy(*DRAW, *herd_year_keys)
            .agg(
                *(
                    node.value().alias(label)
                    for label, node in (levels[herd_keys] | levels[year_keys]).items()
                )
            )
        )
        scans = (
            self.pivot((), levels[()]),
            effects,
            self.pivot(herd_year_keys, levels[herd_year_keys]),
        )
        shared, effects, sizes = run_concurrently(
            self.draws.sparkSession, *(partial(scratch_table, s) for s in scans)
        )
        effect_pivots = {
            keys: effects.filter(_is_at_level(keys)) for keys in (herd_keys, year_keys)
        }
        max_draws = get_max_group_size(shared.join(self.runs, "run_id"), ["study_id"])
        return replace(
            self,
            pivots={(): shared, herd_year_keys: sizes, **effect_pivots},
            gather_herds=max_draws <= MAX_COLOCATED_DRAWS,
        )

    def only(self, draws: DataFrame) -> Self:
        """Filter the ``pivoted`` parameter sets to the given draws."""
        return replace(
            self,
            pivots={
                **self.pivots,
                (): self.pivots[()].join(draws, list(DRAW), "left_semi"),
            },
        )

    def of_herds(self, observations: DataFrame) -> Self:
        """Filter the ``pivoted`` parameter sets to the herds in ``observations`` and disable colocation.

        Intended for the few herds that are too large for a single task.
        """
        herds = scratch_table(
            self.herds.join(observations.select("dau_id").distinct(), "dau_id")
        )
        run_ids = broadcast_if_small(
            self.runs.join(herds, "study_id", "left_semi").select("run_id")
        )
        pivots = {
            keys: pivot.join(run_ids, "run_id", "left_semi")
            for keys, pivot in self.pivots.items()
        }
        return replace(self, herds=herds, pivots=pivots, gather_herds=False)

    def per_draw(
        self, families: Sequence[str], nodes: Mapping[str, Node] | None = None
    ) -> DataFrame:
        """Return one row per draw of the given families, with its run settings and the nodes shared by all herds."""
        return self.pivot((), nodes or {}).join(self.runs_of(families), "run_id")

    def per_herd(self, draws: DataFrame, *herd_columns: str) -> DataFrame:
        """Expand each ``per_draw`` row to one row per herd in its study."""
        herds = self.herds.select("study_id", "dau_id", *herd_columns)
        return spread(
            draws.join(herds, "study_id"),
            *(() if self.gather_herds else DRAW),
            "dau_id",
        )

    def per_herd_year(
        self,
        draws: DataFrame,
        herd_nodes: Mapping[str, Node],
        year_nodes: Mapping[str, Node],
        *herd_columns: str,
    ) -> DataFrame:
        """Expand each ``per_draw`` row to one row per herd and year, adding a column per herd or year node."""
        if not self.gather_herds:
            herds = self.attach(
                self.per_herd(draws, *herd_columns), ["dau_id"], herd_nodes
            )
            return self.attach(explode_years(herds), ["yr"], year_nodes)
        # Join year nodes to each draw as a map before expanding, to avoid shuffling the much larger herd-year table.
        entries = collect_list(struct("yr", struct(*year_nodes)))
        year_maps = (
            self.pivot(["yr"], year_nodes)
            .groupBy(*DRAW)
            .agg(map_from_entries(entries).alias("yearly"))
        )
        herds = self.attach(
            self.per_herd(draws.join(year_maps, list(DRAW), "left"), *herd_columns),
            ["dau_id"],
            herd_nodes,
        )
        herd_years = explode_years(herds).withColumn(
            "yearly", try_element_at("yearly", col("yr"))
        )
        return herd_years.select("*", "yearly.*").drop("yearly")

    def attach(
        self, rows: DataFrame, keys: Sequence[str], nodes: Mapping[str, Node]
    ) -> DataFrame:
        """Left join one column per node indexed by ``dau_id``, ``yr`` or both. Missing values are null."""
        return rows.join(self.pivot(keys, nodes), [*DRAW, *keys], "left")

    def for_every_draw(self, family: str, scores: DataFrame) -> DataFrame:
        """Return scores for every draw of the family, filling in zeros for draws absent from ``scores``."""
        score_cols = [name for name in scores.columns if name not in DRAW]
        joined = self.per_draw([family]).join(
            scores.withColumn("scored", lit(True)), list(DRAW), "left"
        )
        return joined.select(
            *DRAW,
            *(
                when(col("scored"), col(name)).otherwise(0).alias(name)
                for name in score_cols
            ),
        )
