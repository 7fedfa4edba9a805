"""Jobs that fit the survival and composition models to collar checks and surveys."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, struct, when

from herdstats.fitting import rates
from herdstats.fitting.rates import FIT_KEYS, NODE_COLUMNS
from herdstats.fitting.shards import extract_converged_table, convergence, extract_table
from herdstats.functions.calendar import AGEING_MONTH, MONTHS
from herdstats.models import (
    ADULT,
    AGE_LABELS,
    COMPOSITION,
    DEAD_UNKNOWN,
    FATES,
    JUVENILE,
    KNOWN_FATE,
    MULTISTATE,
    RATE_FAMILIES,
    SEX_AND_WINTER,
    SURVIVAL_FAMILIES,
    SURVIVAL_VARIANTS,
    RateFamily,
    select_families,
    select_variants,
)
from herdstats.operators import checks, exposure, histories
from herdstats.operators.distribution import join_splittable
from herdstats.operators.surveys import RATIOS, VALID, with_verdict
from herdstats.plans.inputs import Inputs
from herdstats.sources.workspace import (
    checkpointed,
    resolve_output_folder,
    scratch_table,
    run_concurrently,
    write_tables,
)

# Fixed standard deviations of the effects in the smoothed ratio and range-wide models.
RATIO_POOLING_SD = 0.2
RANGE_POOLING_SD = 0.5
# The range-wide model is a single fit, so its herds are always sharded across several tasks.
RANGE_SHARDS = 8

FAMILY_FIT_KEYS = ("study_id", "model_family", "model_variant")
FULL_SURVIVAL_VARIANT = "feSex_mreTime_dreSpace_wsi"
AGE_CLASS_VARIANT = "feSex_mreTime_dreSpace_nCov"


def build_family_shards(inputs: Inputs, family: RateFamily) -> DataFrame:
    """Build shards of a model family's input counts, including each study's herds that have no counts."""
    if family is COMPOSITION:
        return rates.build_rate_shards(
            rates.survey_counts(inputs.composition), inputs.herds
        )
    return rates.build_rate_shards(
        rates.survival_counts(inputs.exposure, family),
        inputs.herds,
        inputs.winter_index,
    )


def union_family_results(
    spark: SparkSession,
    families: Iterable[RateFamily],
    analyse: Callable[[RateFamily], dict[str, DataFrame]],
) -> dict[str, DataFrame]:
    """Analyse the families concurrently and union same-named result tables, adding a ``model_family`` column."""
    families, tables_by_name = list(families), defaultdict(list)
    for family, tables in zip(
        families,
        run_concurrently(spark, *(partial(analyse, family) for family in families)),
    ):
        for name, table in tables.items():
            tables_by_name[name].append(
                table.select(lit(family.name).alias("model_family"), "*")
            )
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return {
        name: reduce(union_by_name, tables) for name, tables in tables_by_name.items()
    }


def analyse_families(
    inputs: Inputs,
    variants: Sequence[str] | None,
    analyse: Callable[[DataFrame, RateFamily], dict[str, DataFrame]],
    families: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Analyse the shards of ``families`` (default: all), using the requested variants that each family supports."""
    selected_families = select_families(families, RATE_FAMILIES)
    variants = select_variants(
        variants,
        tuple(
            dict.fromkeys(
                name for family in selected_families for name in family.variants
            )
        ),
    )
    variants_by_family = {
        family: supported
        for family in selected_families
        if (supported := [name for name in variants if name in family.variants])
    }
    if KNOWN_FATE in variants_by_family and MULTISTATE in variants_by_family:
        inputs.keep("exposure")

    def analyse_family(family: RateFamily) -> dict[str, DataFrame]:
        return analyse(
            rates.with_variants(
                build_family_shards(inputs, family), family, variants_by_family[family]
            ),
            family,
        )

    return union_family_results(inputs.spark, variants_by_family, analyse_family)


def _fit_shards(
    shards: DataFrame, variants: Sequence[str], family: RateFamily
) -> dict[str, DataFrame]:
    tables = rates.survival_tables(shards, family, variants)
    return tables | {"skipped_fits": rates.skipped_fits(shards, family, variants)}


def fit_variants(
    inputs: Inputs, variants: Sequence[str], family: RateFamily
) -> dict[str, DataFrame]:
    """Fit the variants to the exposure counts and return the ``survival_tables`` results plus ``skipped_fits``."""
    return _fit_shards(build_family_shards(inputs, family), variants, family)


def _fit_survival(
    inputs: Inputs,
    family: RateFamily,
    output_dir: str | None,
    variants: Sequence[str] | None,
) -> DataFrame:
    variants = select_variants(variants, family.variants)
    folder = resolve_output_folder(inputs.spark, output_dir, f"fit_{family.name}")

    def fit_and_write() -> DataFrame:
        return write_tables(folder, **fit_variants(inputs, variants, family))[
            "parameters"
        ]

    def write_unusable_checks() -> None:
        write_tables(
            folder,
            unusable_checks=checks.unusable_checks(
                inputs.collar_checks, inputs.placed_animals
            ),
        )

    return run_concurrently(inputs.spark, fit_and_write, write_unusable_checks)[0].drop(
        "n_deaths"
    )


def fit_known_fate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variants: Sequence[str] | None = None,
    year_start_month: int = 1,
) -> DataFrame:
    """Estimate monthly survival for every study using the known-fate ``variants`` (default: all 16).

    Returns ``parameters``. Also writes ``monthly_rates`` and ``annual_rates`` with standard errors for
    every herd, sex and year, plus the ``convergence``, ``skipped_fits`` and ``unusable_checks`` reports.

    ``yr`` and ``mon`` are relative to ``year_start_month``. Each year uses the winter index of the year it starts in.
    """
    return _fit_survival(
        Inputs(spark, data_dir, year_start_month), KNOWN_FATE, output_dir, variants
    )


def fit_multistate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variants: Sequence[str] | None = None,
    year_start_month: int = 1,
) -> DataFrame:
    """Estimate survival, harvest and other mortality as competing risks. Output tables match ``fit_known_fate``."""
    return _fit_survival(
        Inputs(spark, data_dir, year_start_month), MULTISTATE, output_dir, variants
    )


def fit_uncertain_deaths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: Sequence[str] | None = None,
    variants: Sequence[str] | None = None,
) -> DataFrame:
    """Fit the survival models without imputing unknown months or causes of death.

    These deaths are interval-censored: they may fall in any month since the animal was last detected alive. The
    multi-state family treats a death date as exact only if the cause is known. ``families`` and ``variants`` default
    to all 32 models. Returns ``parameters`` with per-study counts of uncertain deaths, and writes the same fit
    tables as ``fit_known_fate``.
    """
    families, variants = select_families(families, SURVIVAL_FAMILIES), select_variants(
        variants, SURVIVAL_VARIANTS
    )
    inputs = Inputs(spark, data_dir)
    sightings = histories.sightings(inputs.collar_checks).withColumn(
        "is_unexplained", col("death.status") == DEAD_UNKNOWN
    )
    tracks = checkpointed(
        histories.tracks(
            sightings, inputs.placed_animals.select("animal_id", *histories.STRATUM)
        )
    )
    spell = histories.death_spell()
    is_uncertain = {
        KNOWN_FATE: spell.start < spell.end,
        MULTISTATE: spell.isNotNull() & col("is_unexplained"),
    }

    def fit_family(family: RateFamily) -> dict[str, DataFrame]:
        annotated_tracks = tracks.withColumn(
            "open_death", when(is_uncertain[family], spell)
        )
        shards = rates.build_open_death_shards(
            annotated_tracks, family, inputs.herds, inputs.winter_index
        )
        return _fit_shards(shards, variants, family)

    results = union_family_results(spark, families, fit_family)
    uncertain_death_counts = tracks.groupBy("study_id").agg(
        count_if(is_uncertain[KNOWN_FATE]).alias("n_gap_deaths"),
        count_if(is_uncertain[MULTISTATE]).alias("n_unknown_cause"),
    )
    nodes = results["parameters"].select(
        *FAMILY_FIT_KEYS, *NODE_COLUMNS, "estimate", "se"
    )
    results["parameters"] = join_splittable(nodes, uncertain_death_counts, ["study_id"])
    return write_tables(
        resolve_output_folder(spark, output_dir, "fit_uncertain_deaths"), **results
    )["parameters"]


def _filter_observed_rates(
    annual_rates: DataFrame, counts: DataFrame, n_occasions: int = len(MONTHS)
) -> DataFrame:
    """Keep annual rates whose herd, sex and year have counts. Month effects require counts on all of the year's occasions."""
    year_coverage = counts.groupBy("study_id", "yr").agg(
        (count_distinct("mon") == n_occasions).alias("is_whole")
    )
    observed_rates = annual_rates.join(
        counts, ["study_id", "dau_id", "sex", "yr"], "left_semi"
    )
    has_month_effects = col("model_variant").contains(MULTISTATE.period_switch)
    return (
        join_splittable(observed_rates, year_coverage, ["study_id", "yr"])
        .filter(col("is_whole") | ~has_month_effects)
        .drop("is_whole")
    )


def fit_seasonal_survival(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: int = 11,
    n_occasions: int = 6,
    families: Sequence[str] | None = None,
    variants: Sequence[str] | None = None,
) -> DataFrame:
    """Fit the survival models over a season of ``n_occasions`` months starting at ``first_month`` (default: winter).

    Each season uses the year and winter index of its last month. ``families`` and ``variants`` default to all 32
    models. Returns the union of ``parameters`` and ``seasonal_rates`` (terms s, h and o) for the herds, sexes and
    seasons with sufficient data. Also writes ``monthly_rates``, ``convergence`` and ``skipped_fits``.
    """
    families, variants = select_families(families, SURVIVAL_FAMILIES), select_variants(
        variants, SURVIVAL_VARIANTS
    )
    inputs = Inputs(spark, data_dir)
    inputs.exposure = checkpointed(
        exposure.filter_to_season(inputs.exposure, first_month, n_occasions)
    )
    sample_sizes = inputs.exposure.groupBy("study_id").agg(
        F.sum("at_risk").alias("n_intervals")
    )

    def fit_family(family: RateFamily) -> dict[str, DataFrame]:
        shards = build_family_shards(inputs, family).withColumn(
            "n_occasions", lit(n_occasions)
        )
        tables = _fit_shards(shards, variants, family)
        seasonal_rates = _filter_observed_rates(
            tables.pop("annual_rates"), inputs.exposure, n_occasions
        )
        seasonal_rates = rates.unpivot_by_kind(
            seasonal_rates,
            [*FIT_KEYS, "dau_id", "yr", "sex"],
            rates.predicted_quantities(family),
        )
        tables["seasonal_rates"] = join_splittable(
            seasonal_rates, sample_sizes, ["study_id"]
        ).withColumnRenamed("kind", "term")
        return {
            name: table.withColumnRenamed("mon", "mon_index")
            for name, table in tables.items()
        }

    saved_tables = write_tables(
        resolve_output_folder(spark, output_dir, "fit_seasonal"),
        **union_family_results(spark, families, fit_family),
    )
    combined = saved_tables["parameters"].unionByName(
        saved_tables["seasonal_rates"], allowMissingColumns=True
    )
    return combined.select(
        *FAMILY_FIT_KEYS, *combined.drop(*FAMILY_FIT_KEYS, "n_deaths").columns
    )


def fit_age_class_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variant: str = AGE_CLASS_VARIANT,
    year_start_month: int = AGEING_MONTH,
) -> DataFrame:
    """Fit the multi-state model separately to each study's juveniles and adults.

    By default, years start in the month when animals change age class.

    Returns the union of ``parameters`` and ``annual_rates`` (terms s, h and o). A herd, sex and year has rates only
    if animals of that age were at risk and, for variants with month effects, the fit covers every month of the year.
    Writes both tables, plus ``convergence`` and ``left_out_animals`` (animals of unknown age).
    """
    inputs = Inputs(spark, data_dir, year_start_month)
    age_exposure = exposure.exposure_by_age(inputs.tracks, year_start_month).filter(
        col("age").isin(JUVENILE, ADULT)
    )
    counts = checkpointed(
        rates.survival_counts(
            age_exposure.withColumn("study_id", struct("study_id", "age")), MULTISTATE
        )
    )
    shards = rates.with_variants(rates.build_rate_shards(counts), MULTISTATE, [variant])
    keys = [*FIT_KEYS, "sample_size"]
    annual_keys = ["study_id", "dau_id", "sex", "yr"]
    fits = scratch_table(rates.fit_rates(shards, MULTISTATE, ["nodes", "annual"], keys))

    annual_rates = _filter_observed_rates(extract_table(fits, keys, "annual"), counts)
    null_columns = dict.fromkeys(("outcome", "mon"), lit(None).cast("int"))
    annual_rates = rates.unpivot_by_kind(
        annual_rates, [*annual_keys, "sample_size"], FATES
    ).withColumns({"term": col("kind"), **null_columns})

    node_columns = (
        col(name).alias("mon_index") if name == "mon" else name for name in NODE_COLUMNS
    )
    columns = [
        "study_id.*",
        *node_columns,
        "estimate",
        "se",
        col("sample_size").alias("n_intervals"),
    ]
    is_age_unknown = col("captured_on").isNull() | ~col("age_class").isin(
        *AGE_LABELS
    ).eqNullSafe(True)
    saved_tables = write_tables(
        resolve_output_folder(spark, output_dir, "fit_age_class_rates"),
        parameters=extract_table(fits, keys, "nodes").select(*columns),
        annual_rates=annual_rates.select(*columns),
        convergence=convergence(fits, ["study_id.*"]),
        left_out_animals=inputs.collar_animals.filter(is_age_unknown).select(
            "animal_id", "age_class", "captured_on"
        ),
    )
    return saved_tables["parameters"].union(saved_tables["annual_rates"])


def fit_composition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variants: Sequence[str] | None = None,
) -> DataFrame:
    """Estimate the shares of young, females and males for every study using ``variants`` (default: all 4).

    Returns ``parameters``. Also writes ``shares`` and ratios with standard errors for every herd and
    year, plus the ``convergence`` and ``invalid_surveys`` reports.
    """
    inputs = Inputs(spark, data_dir)
    variants = select_variants(variants, COMPOSITION.variants)
    keys = [*FIT_KEYS, "sample_size"]
    inputs.keep("latest_surveys")
    shards = build_family_shards(inputs, COMPOSITION)
    variant_shards = rates.with_variants(shards, COMPOSITION, variants)
    fits = checkpointed(
        rates.fit_rates(variant_shards, COMPOSITION, ["nodes", "composition"], keys)
    )
    parameters = extract_table(fits, keys, "nodes").withColumn(
        "n_surveys", col("sample_size")
    )
    return write_tables(
        resolve_output_folder(spark, output_dir, "fit_composition"),
        parameters=parameters.drop("sample_size", "mon", "age", "sex"),
        shares=extract_table(fits, FIT_KEYS, "composition"),
        convergence=convergence(fits, FIT_KEYS),
        invalid_surveys=with_verdict(inputs.latest_surveys, inputs.herds).filter(
            col("verdict") != VALID
        ),
    )["parameters"]


def predict_annual_rates(inputs: Inputs, variant: str = SEX_AND_WINTER) -> DataFrame:
    """Predict annual rates by ``kind`` from one multi-state variant, wherever its sex and winter terms are known."""
    shards = build_family_shards(inputs, MULTISTATE)
    fits = rates.fit_rates(
        rates.with_variants(shards, MULTISTATE, [variant]), MULTISTATE, ["annual"]
    )
    return rates.unpivot_by_kind(
        extract_converged_table(fits, [], "annual"), ["dau_id", "sex", "yr"], FATES
    )


def fitted_annual_rates(
    spark: SparkSession, data_dir: str, variant: str = SEX_AND_WINTER
) -> DataFrame:
    """Estimate each herd's annual survival and mortality, with standard errors, from per-study sex and winter effects.

    Fails if a fit does not converge, like the other jobs that write no ``convergence`` table.
    """
    return predict_annual_rates(Inputs(spark, data_dir), variant)


def fit_ratios(inputs: Inputs, sd: float = RATIO_POOLING_SD) -> DataFrame:
    """Fit the composition model with herd and year effects, fixing all standard deviations at ``sd``."""
    shards = build_family_shards(inputs.keep("composition"), COMPOSITION)
    pooled_shards = rates.with_variants(shards, COMPOSITION, ["tT_dD"]).withColumn(
        "held_sds", lit(float(sd))
    )
    return rates.fit_rates(pooled_shards, COMPOSITION, ["composition"])


def get_ratios_with_survey_counts(shares: DataFrame, inputs: Inputs) -> DataFrame:
    """Return the ratios of fitted shares by ``kind``, with the survey count for each herd and year."""
    shares_with_counts = shares.join(
        inputs.composition.select("dau_id", "yr", "n_surveys"), ["dau_id", "yr"], "left"
    )
    ratios = rates.unpivot_by_kind(
        shares_with_counts.fillna({"n_surveys": 0}),
        ["dau_id", "yr", "n_surveys"],
        RATIOS,
    )
    return ratios.select("dau_id", "yr", "kind", "n_surveys", "estimate", "se")


def predict_ratios(inputs: Inputs, sd: float = RATIO_POOLING_SD) -> DataFrame:
    return get_ratios_with_survey_counts(
        extract_converged_table(fit_ratios(inputs, sd), [], "composition"), inputs
    )


def fitted_composition_ratios(
    spark: SparkSession, data_dir: str, sd: float = RATIO_POOLING_SD
) -> DataFrame:
    """Smooth fawn:doe and buck:doe ratios across herds and years with a fixed ``sd``, imputing unsurveyed years."""
    return predict_ratios(Inputs(spark, data_dir), sd)


def fit_rangewide_survival(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sd: float = RANGE_POOLING_SD,
) -> DataFrame:
    """Fit one known-fate model across all studies, so that herds with sparse data benefit from partial pooling.

    The model has sex, winter, month and herd terms, with fixed standard deviations. Cells without a winter index are
    excluded. Returns annual survival per herd, sex and year, and writes ``parameters`` and ``convergence``.
    """
    inputs = Inputs(spark, data_dir)
    matched_exposure = inputs.exposure.join(
        exposure.get_winter_severity(inputs.winter_index), ["dau_id", "yr"], "left_semi"
    )
    counts = checkpointed(
        rates.survival_counts(
            matched_exposure.withColumn("study_id", lit(0)), KNOWN_FATE
        )
    )
    shards = rates.build_rate_shards(
        counts, winter_index=inputs.winter_index, min_shards=RANGE_SHARDS
    )
    pooled_shards = rates.with_variants(
        shards.withColumn("held_sds", lit(float(sd))),
        KNOWN_FATE,
        [FULL_SURVIVAL_VARIANT],
    )
    fits = checkpointed(rates.fit_rates(pooled_shards, KNOWN_FATE, ["nodes", "annual"]))
    write_tables(
        resolve_output_folder(spark, output_dir, "fit_rangewide_survival"),
        parameters=extract_table(fits, [], "nodes").drop("age"),
        convergence=convergence(fits, []),
    )
    join_keys = ["dau_id", "sex", "yr"]
    annual_counts = counts.groupBy(*join_keys).agg(
        F.sum("sample_size").alias("at_risk"), F.sum("count_0").alias("survived")
    )
    return annual_counts.join(
        extract_table(fits, [], "annual").select(
            *join_keys, col("s").alias("s_annual")
        ),
        join_keys,
    )


def fit_known_fate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sex and winter effects on survival without assuming that animals died in the month they were found."""
    inputs = Inputs(spark, data_dir)
    return rates.fit_spells(inputs.spell_counts, inputs.winter_index)


def cross_validate_known_fate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether sex and winter effects improve survival predictions, using leave-one-year-out cross-validation."""
    inputs = Inputs(spark, data_dir)
    return rates.cross_validate(inputs.exposure, inputs.winter_index)


def rank_fitted_variants(
    spark: SparkSession, data_dir: str, variants: Sequence[str] | None = None
) -> DataFrame:
    """Rank each study's survival and composition variants by deviance information criterion (DIC).

    Returns one row per family, study and fitted variant, with its ``dic``, ``weight`` and ``place``.
    """

    def rank_family_variants(
        shards: DataFrame, family: RateFamily
    ) -> dict[str, DataFrame]:
        return {"ranks": rates.rank_variants(shards, family)}

    return analyse_families(Inputs(spark, data_dir), variants, rank_family_variants)[
        "ranks"
    ]
