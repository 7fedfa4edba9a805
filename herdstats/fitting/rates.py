"""Fit the survival and composition models to count data.

A *counts* DataFrame has one row per study, herd, sex, year and month, with the number of animals per outcome in
``count_0``, ``count_1`` and so on. The last outcome is the baseline. Rows sharing a ``study_id`` are fitted together.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    element_at,
    exp,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from herdstats.fitting.rate_model import OpenDeathModel, RateModel, SpellModel
from herdstats.fitting.shards import (
    COMMON_TABLES,
    NODES_SCHEMA,
    extract_converged_table,
    convergence,
    fit,
    require_converged,
    pack_shards,
    extract_table,
)
from herdstats.functions.calendar import MONTHS, year_of
from herdstats.functions.numeric import count_log
from herdstats.models import (
    COMPOSITION,
    FATES,
    KNOWN_FATE,
    WINTER_SWITCH,
    RateFamily,
    select_variants,
)
from herdstats.operators.distribution import join_splittable
from herdstats.operators.exposure import (
    CELL,
    OUTCOME_STATES,
    count_known_outcomes,
    count_unresolved_deaths,
    get_winter_severity,
    with_winter,
)
from herdstats.operators.surveys import CLASS_COUNTS, RATIOS, SHARES
from herdstats.sources.workspace import checkpointed, scratch_table

FIT_KEYS = ("study_id", "model_variant")
NODE_COLUMNS = ("term", "outcome", "dau_id", "yr", "mon", "sex")

# At about 200 cells per herd, a shard is a few megabytes and needs a few hundred megabytes for prediction.
HERDS_PER_SHARD = 512

FIXED_VARIANTS = tuple(
    name
    for name in KNOWN_FATE.variants
    if KNOWN_FATE.herd_switch not in name and KNOWN_FATE.period_switch not in name
)


def _as_counts(
    df: DataFrame, outcomes: Iterable[Column], sample_size_col: str
) -> DataFrame:
    count_cols = (count.alias(f"count_{i}") for i, count in enumerate(outcomes))
    optional_cols = [name for name in df.columns if name == "open_spells"]
    return df.select(
        "study_id",
        *CELL,
        *count_cols,
        col(sample_size_col).alias("sample_size"),
        *optional_cols,
    )


def survival_counts(cells: DataFrame, family: RateFamily) -> DataFrame:
    """Convert exposure cells to counts. The known-fate model combines all causes of death."""
    survived, harvested, other = map(col, OUTCOME_STATES)
    outcomes = (
        (survived, harvested + other)
        if family is KNOWN_FATE
        else (survived, harvested, other)
    )
    return _as_counts(cells, outcomes, "at_risk")


def survey_counts(composition: DataFrame) -> DataFrame:
    """Convert class totals per herd and year to counts, using a constant sex and month."""
    cells = composition.withColumns({"sex": lit(1), "mon": lit(1)})
    return _as_counts(cells, map(col, CLASS_COUNTS), "n_surveys")


def predicted_quantities(family: RateFamily) -> tuple[str, ...]:
    """Return the family's prediction column names. Each has a matching ``_se`` column."""
    if family == COMPOSITION:
        return (*SHARES, *RATIOS)
    return FATES[:1] if family == KNOWN_FATE else FATES


def _schemas(family: RateFamily) -> dict[str, str]:
    scalar_fields = ", ".join(
        f"{name} double, {name}_se double" for name in predicted_quantities(family)
    )
    array_fields = scalar_fields.replace("double", "array<double>")
    return COMMON_TABLES | {
        "monthly_by_year": f"dau_id bigint, sex int, yr int, n_years int, n_months int, {array_fields}",
        "monthly": f"dau_id bigint, sex int, yr int, n_years int, mon int, {scalar_fields}",
        "annual": f"dau_id bigint, sex int, yr int, n_years int, {scalar_fields}",
        "composition": f"dau_id bigint, yr int, n_years int, {scalar_fields}",
    }


def build_rate_shards(
    counts: DataFrame,
    herds: DataFrame | None = None,
    winter_index: DataFrame | None = None,
    herds_per_shard: int = HERDS_PER_SHARD,
    min_shards: int = 1,
    deaths: DataFrame | None = None,
) -> DataFrame:
    """Pack counts into shards. Pass ``herds`` to also get predictions for a study's herds that have no counts.

    ``cells_without_wsi`` is the number of cells per study with no match in ``winter_index``. If herd IDs are only
    unique within a study, the winter index must also have a ``study_id``. ``deaths`` is the output of
    ``count_unresolved_deaths``, which holds the deaths excluded from the counts.
    """
    count_cols = [name for name in counts.columns if name.startswith("count_")]
    month = (col("yr") * len(MONTHS) + col("mon") - 1).alias("month")
    # Matching hashes identify years with identical data.
    month_hash = bit_xor(xxhash64(*counts.drop("study_id", "yr").columns)).alias("mark")
    counts = (
        counts.withColumn("wsi", lit(None))
        if winter_index is None
        else with_winter(counts, winter_index)
    )
    counts = checkpointed(counts.select("*", month))
    monthly_totals = counts.groupBy("study_id", "month").agg(
        month_hash,
        collect_set("sex").alias("sexes"),
        *(F.sum(name).alias(name) for name in (*count_cols, "sample_size")),
        count_if(col("wsi").isNull()).alias("cells_without_wsi"),
    )
    studies = monthly_totals.groupBy("study_id").agg(
        collect_list(struct("month", "mark", array(*count_cols).alias("counts"))).alias(
            "months"
        ),
        array_distinct(flatten(collect_set("sexes"))).alias("sexes"),
        array(*map(F.sum, count_cols)).alias("totals_by_outcome"),
        *(F.sum(name).alias(name) for name in ("sample_size", "cells_without_wsi")),
    )
    herd_rows = counts.groupBy("study_id", "dau_id").agg(
        collect_list(struct("sex", "month", *count_cols)).alias("cells")
    )
    if deaths is not None:
        spells = collect_list(struct("sex", "start", "end", "n_deaths")).alias("deaths")
        herd_rows = herd_rows.join(
            deaths.groupBy("study_id", "dau_id").agg(spells),
            ["study_id", "dau_id"],
            "left",
        )
    if herds is not None:
        herd_rows = herds.select("study_id", "dau_id").join(
            herd_rows, ["study_id", "dau_id"], "left"
        )
    if winter_index is not None:
        severity = get_winter_severity(winter_index)
        winters = collect_list(struct("yr", "wsi")).alias("winters")
        join_keys = severity.drop("yr", "wsi").columns
        herd_rows = herd_rows.join(
            severity.groupBy(*join_keys).agg(winters), join_keys, "left"
        )
    return pack_shards(herd_rows, studies, herds_per_shard, min_shards)


def build_open_death_shards(
    tracks: DataFrame,
    family: RateFamily,
    herds: DataFrame,
    winter_index: DataFrame,
    herds_per_shard: int = HERDS_PER_SHARD,
) -> DataFrame:
    """Build rate shards from tracks, treating the month and cause of each ``open_death`` as unknown."""
    counts = survival_counts(count_known_outcomes(tracks), family)
    return build_rate_shards(
        counts,
        herds,
        winter_index,
        herds_per_shard,
        deaths=count_unresolved_deaths(tracks),
    )


def _explode_variants(
    shards: DataFrame, family: RateFamily, variants: Iterable[str] | None
) -> DataFrame:
    return shards.withColumn(
        "model_variant", explode(lit(list(select_variants(variants, family.variants))))
    )


def is_missing_winter_index() -> Column:
    """Return whether a shard's variant has a winter effect but its study has cells with no winter index."""
    return col("model_variant").contains(WINTER_SWITCH) & (col("cells_without_wsi") > 0)


def with_variants(
    shards: DataFrame, family: RateFamily, variants: Iterable[str] | None = None
) -> DataFrame:
    """Replicate shards for each variant, skipping winter variants unless every cell has a winter index."""
    return _explode_variants(shards, family, variants).filter(
        ~is_missing_winter_index()
    )


def skipped_fits(
    shards: DataFrame, family: RateFamily, variants: Iterable[str] | None = None
) -> DataFrame:
    """Return the study and variant pairs that ``with_variants`` filters out."""
    candidate_fits = _explode_variants(shards.filter("is_lead"), family, variants)
    return candidate_fits.filter(is_missing_winter_index()).select(
        *FIT_KEYS, "cells_without_wsi"
    )


def _get_model_class(shards: DataFrame) -> type[RateModel]:
    return (
        OpenDeathModel
        if "deaths" in shards.schema["herds"].dataType.elementType.names
        else RateModel
    )


def fit_rates(
    shards: DataFrame,
    family: RateFamily,
    tables: Sequence[str],
    keys: Sequence[str] = FIT_KEYS,
    expand_shards: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Fit shards that have a ``model_variant`` or get one from ``expand_shards``. See ``_schemas`` for the tables."""
    schemas = {name: _schemas(family)[name] for name in tables}
    return fit(
        shards,
        keys,
        partial(_get_model_class(shards), family),
        schemas,
        repeated=expand_shards,
    )


def _explode_months(df: DataFrame, family: RateFamily) -> DataFrame:
    """Explode the ``monthly_by_year`` table to one row per month."""
    array_cols = [
        f"{name}{suffix}"
        for name in predicted_quantities(family)
        for suffix in ("", "_se")
    ]
    value_cols = (
        element_at(name, least("mon", size(name))).alias(name) for name in array_cols
    )
    exploded = df.withColumn("mon", explode(lit(list(MONTHS)))).filter(
        col("mon") <= col("n_months")
    )
    return exploded.select(
        *df.drop("n_months", *array_cols).columns, "mon", *value_cols
    )


def survival_tables(
    shards: DataFrame, family: RateFamily, variants: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Fit shards and return the ``parameters``, ``monthly_rates``, ``annual_rates`` and ``convergence`` tables.

    Shards without a ``model_variant`` are expanded by ``with_variants``. The ``parameters`` table includes the study's
    ``n_intervals`` and ``n_deaths``.
    """
    expand_shards = (
        None
        if "model_variant" in shards.columns
        else partial(with_variants, family=family, variants=variants)
    )
    sizes = {
        "n_intervals": col("sample_size"),
        "n_deaths": col("sample_size") - col("totals_by_outcome")[0],
    }
    keys = [*FIT_KEYS, *sizes]
    tables = ["nodes", "monthly_by_year", "annual"]
    fits = scratch_table(
        fit_rates(shards.withColumns(sizes), family, tables, keys, expand_shards)
    )
    sds_converged = col("converged") & (
        col("passes") < _get_model_class(shards).sd_passes
    )
    return {
        "parameters": extract_table(fits, keys, "nodes").select(
            *FIT_KEYS, *NODE_COLUMNS, "estimate", "se", *sizes
        ),
        "monthly_rates": _explode_months(
            extract_table(fits, FIT_KEYS, "monthly_by_year"), family
        ),
        "annual_rates": extract_table(fits, FIT_KEYS, "annual"),
        "convergence": convergence(fits, FIT_KEYS, sds_converged.alias("sds_settled")),
    }


def unpivot_by_kind(
    predictions: DataFrame, keys: Sequence[str], kinds: Iterable[str]
) -> DataFrame:
    """Unpivot predictions to one row per ``kind`` with its ``estimate`` and ``se``, dropping null estimates."""
    structs = (
        struct(
            lit(kind).alias("kind"),
            col(kind).alias("estimate"),
            col(f"{kind}_se").alias("se"),
        )
        for kind in kinds
    )
    return predictions.select(*keys, inline(array(*structs))).filter(
        col("estimate").isNotNull()
    )


def rank_variants(shards: DataFrame, family: RateFamily) -> DataFrame:
    """Fit shards that have a ``model_variant`` and rank each study's variants by deviance information criterion (DIC).

    Deviance is computed on individual animal outcomes, without multinomial coefficients. ``weight`` is the
    variant's DIC weight, normalized to sum to 1 within each study.
    """
    fits = extract_table(
        fit_rates(shards, family, ["adequacy"]), [*FIT_KEYS, "converged"], "adequacy"
    )
    sums = fits.groupBy(*FIT_KEYS, "converged").agg(
        *(F.sum(name).alias(name) for name in ("deviance", "n_effective"))
    )
    study_window = Window.partitionBy("study_id")
    dic = col("dic")
    return (
        sums.withColumn("dic", col("deviance") + 2 * col("n_effective"))
        .withColumn("weight", exp((F.min(dic).over(study_window) - dic) / 2))
        .withColumn("weight", col("weight") / F.sum("weight").over(study_window))
        .withColumn(
            "place",
            row_number().over(study_window.orderBy(F.round(dic, 6), "model_variant")),
        )
    )


def cross_validate(
    cells: DataFrame, winter_index: DataFrame, herds_per_shard: int = HERDS_PER_SHARD
) -> DataFrame:
    """Run leave-one-year-out cross-validation per study on the known-fate variants without random effects."""
    # These variants have one rate per herd, sex and year, so aggregate months before replicating rows across folds.
    annual_counts = checkpointed(
        survival_counts(cells, KNOWN_FATE)
        .groupBy("study_id", "dau_id", "sex", "yr")
        .agg(
            lit(1).alias("mon"),
            *(
                F.sum(name).alias(name)
                for name in ("count_0", "count_1", "sample_size")
            ),
        )
        .transform(with_winter, winter_index)
    )
    studies = annual_counts.groupBy("study_id").agg(
        collect_set("yr").alias("years"),
        count_if(col("wsi").isNull()).alias("cells_without_wsi"),
    )
    training = (
        join_splittable(annual_counts, studies, ["study_id"])
        .withColumn("held_out", explode(array_remove("years", col("yr"))))
        .withColumn("study_id", struct("study_id", "held_out", "cells_without_wsi"))
        .drop("years", "held_out", "cells_without_wsi", "wsi")
    )
    shards = build_rate_shards(training, None, winter_index, herds_per_shard)
    folds = shards.withColumn("cells_without_wsi", col("study_id.cells_without_wsi"))
    fits = fit_rates(
        with_variants(folds, KNOWN_FATE, FIXED_VARIANTS), KNOWN_FATE, ["nodes"]
    )

    def get_estimate(term: str, default: float) -> Column:
        sex = col("sex")
        matches = F.filter(
            "nodes",
            lambda node: (node["term"] == term) & (coalesce(node["sex"], sex) == sex),
        )
        return coalesce(get(matches, 0)["estimate"], lit(default))

    logit = get_estimate("mu", *KNOWN_FATE.intercept_means) + get_estimate(
        "wsi_eff", 0.0
    ) * zeroifnull("wsi")
    survived = col("count_0")
    died = col("count_1")
    survival_prob = col("s")
    nodes = require_converged("nodes").alias("nodes")
    return (
        fits.filter("is_lead")
        .select(
            "study_id.study_id",
            col("study_id.held_out").alias("yr"),
            "model_variant",
            nodes,
        )
        .transform(join_splittable, annual_counts, ["study_id", "yr"])
        .withColumn("s", 1 / (1 + exp(-logit)))
        .groupBy(*FIT_KEYS, "yr")
        .agg(
            F.sum("sample_size").alias("at_risk"),
            F.sum(died).alias("deaths"),
            F.sum(col("sample_size") * (1 - survival_prob)).alias("expected_deaths"),
            F.sum(
                count_log(survived, survival_prob) + count_log(died, 1 - survival_prob)
            ).alias("loglik"),
        )
    )


def fit_spells(
    spell_counts: DataFrame,
    winter_index: DataFrame,
    herds_per_shard: int = HERDS_PER_SHARD,
) -> DataFrame:
    """Fit sex and winter effects to whole spells for each study with complete winter index coverage."""
    died, yr = col("died"), col("yr")
    months_in_year = (
        least("end", (yr + 1) * len(MONTHS) - 1)
        - greatest("start", yr * len(MONTHS))
        + 1
    )
    # Split spells at year boundaries. Spells without a death are merged into one spell per herd and sex.
    bounds = (
        when(died, col(name)).otherwise(0).alias(name) for name in ("start", "end")
    )
    segments = checkpointed(
        spell_counts.withColumn(
            "yr", explode(sequence(year_of("start"), year_of("end")))
        )
        .groupBy("study_id", "dau_id", "sex", "yr", "died", *bounds)
        .agg(
            F.sum(months_in_year * when(died, 1).otherwise(col("n_spells"))).alias(
                "months"
            ),
            F.max(when(died, col("n_spells")).otherwise(1)).alias("n_spells"),
        )
        .transform(with_winter, winter_index)
    )
    is_gap_end = (col("start") < col("end")) & (yr == year_of("end"))
    studies = segments.groupBy("study_id").agg(
        collect_set("sex").alias("sexes"),
        F.sum(when(is_gap_end, col("n_spells")).otherwise(0)).alias("n_gap_deaths"),
        bool_and(col("wsi").isNotNull()).alias("has_wsi"),
    )
    segment_struct = struct("sex", "died", "start", "end", "wsi", "months", "n_spells")
    herds = segments.groupBy("study_id", "dau_id").agg(
        collect_list(segment_struct).alias("pieces")
    )
    keys = ["study_id", "n_gap_deaths"]
    shards = pack_shards(herds, studies.filter("has_wsi"), herds_per_shard)
    fits = fit(shards, keys, SpellModel, {"nodes": NODES_SCHEMA})
    return extract_converged_table(fits, keys, "nodes").select(
        "study_id", "term", "sex", "estimate", "se", "n_gap_deaths"
    )
