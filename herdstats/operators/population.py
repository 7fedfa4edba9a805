"""Evaluate the population model for supplied parameter sets: rates, predictions, totals and growth.

Operators work on *herd-years* in wide format: one row per draw, herd and year, with a column per class for sizes,
vital rates and harvest. Classes are unpivoted to rows only in the final projection.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    inline,
    lag,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from herdstats.functions.demography import (
    RATES,
    SIZES,
    after_harvest,
    class_totals,
    cohort_moments,
    fawns_per_sex,
    guarded_ratio,
)
from herdstats.functions.numeric import softmax
from herdstats.models import (
    ADULT,
    CLASSES,
    FATES,
    FAWN,
    FEMALE,
    HUNTED_CLASSES,
    INITIAL_SIZES,
    POPULATION,
    RECRUITMENT_EFFECT,
    VITAL_EFFECTS,
    survival_effect,
)
from herdstats.operators.draws import (
    DRAW,
    Node,
    ParameterSets,
    explode_years,
    is_switch_enabled,
)

HERD = (*DRAW, "dau_id")
HERD_YEAR = (*HERD, "yr")
TOTALS = ("young", "females", "males", "total", "yf", "mf")


def explode_classes(
    classes: Iterable[tuple[int, int]],
    columns_fn: Callable[[int, int], dict[str, Column]],
) -> Column:
    """Return a generator column that emits one row per class, with ``age``, ``sex`` and the ``columns_fn`` columns."""

    def build_struct(age: int, sex: int) -> Column:
        columns = {"age": lit(age), "sex": lit(sex)} | columns_fn(age, sex)
        return struct(*(column.alias(name) for name, column in columns.items()))

    return inline(array(*(build_struct(age, sex) for age, sex in classes)))


def herd_years(param_sets: ParameterSets) -> DataFrame:
    """Return one row per draw, herd and year of the population runs, with the herd's assumed initial sizes."""
    return explode_years(
        param_sets.per_herd(param_sets.per_draw([POPULATION]), *INITIAL_SIZES)
    )


def herd_years_with_rates(param_sets: ParameterSets) -> DataFrame:
    """Return ``herd_years`` with recruitment ``r`` and ``RATES``. Of the fate logits, only survival has effects."""
    shared_nodes = {"r_mu": Node("r_mu")} | {
        f"base_{name}": Node("base", FATES.index(fate) + 1, age=age, sex=sex)
        for (fate, age, sex), name in RATES.items()
    }

    def build_effect_nodes(level: str) -> dict[str, Node]:
        return {
            f"{level}_{effect.name}": Node(effect.term, sex=effect.sex)
            for effect in VITAL_EFFECTS
        }

    draws = param_sets.per_draw([POPULATION], shared_nodes)
    years = param_sets.per_herd_year(
        draws, build_effect_nodes("herd"), build_effect_nodes("year"), *INITIAL_SIZES
    )
    effects = {
        effect.name: zeroifnull(
            when(
                is_switch_enabled(effect.herd_switch), col(f"herd_{effect.name}")
            ).when(is_switch_enabled(effect.year_switch), col(f"year_{effect.name}"))
        )
        for effect in VITAL_EFFECTS
    }

    logits = {}
    rates = {"r": exp(col("r_mu") + col(RECRUITMENT_EFFECT.name))}
    for age, sex in HUNTED_CLASSES:
        rate_cols = [RATES[fate, age, sex] for fate in FATES]
        log_survival, log_harvest, log_other = (
            log(f"base_{name}") for name in rate_cols
        )
        logits[f"logit_{rate_cols[0]}"] = (
            log_survival - log_other + col(survival_effect(age, sex).name)
        )
        logits[f"logit_{rate_cols[1]}"] = log_harvest - log_other
        rates |= zip(
            rate_cols,
            softmax(col(f"logit_{rate_cols[0]}"), col(f"logit_{rate_cols[1]}")),
        )
    years_with_rates = years.withColumns(effects).withColumns(logits).withColumns(rates)
    return years_with_rates.select(*HERD_YEAR, "first_yr", *INITIAL_SIZES, *rates)


def with_sizes(years: DataFrame, param_sets: ParameterSets) -> DataFrame:
    """Add the draw's abundances as the ``SIZES`` columns."""
    nodes = {name: Node("n", age=age, sex=sex) for (age, sex), name in SIZES.items()}
    return param_sets.attach(years, ["dau_id", "yr"], nodes)


def with_harvest(years: DataFrame, yearly_harvest: DataFrame) -> DataFrame:
    """Add the recorded harvest as the ``HARVESTS`` columns, null where it is unreported."""
    return years.join(yearly_harvest.drop("study_id"), ["dau_id", "yr"], "left")


def is_first_year() -> Column:
    return col("yr") == col("first_yr")


def vital_rates(years: DataFrame) -> DataFrame:
    """Unpivot survival, harvest and other mortality to one row per class. Fawns have no rates, so all are set to 0."""

    def get_rates(age: int, sex: int) -> dict[str, Column]:
        return {
            fate: lit(0.0) if age == FAWN else col(RATES[fate, age, sex])
            for fate in FATES
        }

    return years.select(*HERD_YEAR, explode_classes(CLASSES, get_rates))


def with_predictions(years: DataFrame) -> DataFrame:
    """Add predictions for each hunted class from the previous year's sizes, harvest and mortality.

    The new columns are ``remaining``, ``expected`` and ``variance``, each suffixed with the age and sex.
    """
    herd_window = Window.partitionBy(*HERD).orderBy("yr")
    lagged, moments = {}, {}
    for age, sex in HUNTED_CLASSES:
        remaining_col = f"remaining_{age}_{sex}"
        mortality_col = f"last_o_{age}_{sex}"
        lagged[remaining_col] = lag(after_harvest(age, sex)).over(herd_window)
        lagged[mortality_col] = lag(RATES["o", age, sex]).over(herd_window)
        moment_cols = (f"expected_{age}_{sex}", f"variance_{age}_{sex}")
        moments |= zip(
            moment_cols, cohort_moments(col(remaining_col), col(mortality_col))
        )
    return years.withColumns(lagged).withColumns(moments)


def advance_cohorts(years: DataFrame) -> DataFrame:
    """Unpivot the output of ``with_predictions`` to one row per class, excluding the first year."""

    def get_prediction(age: int, sex: int) -> dict[str, Column]:
        return {
            name: col(f"{name}_{age}_{sex}")
            for name in ("remaining", "expected", "variance")
        }

    return (
        with_predictions(years)
        .filter(~is_first_year())
        .select(*HERD_YEAR, explode_classes(HUNTED_CLASSES, get_prediction))
    )


def expected_fawns(years: DataFrame) -> DataFrame:
    """Compute the expected fawns per sex from each year's adult females, and the draw's residual."""
    adult_females = col(SIZES[ADULT, FEMALE])
    expected = fawns_per_sex(adult_females, col("r"))
    residual = col(SIZES[FAWN, FEMALE]) - expected
    later_years = years.filter(~is_first_year())
    return later_years.select(
        *HERD_YEAR,
        adult_females.alias("does"),
        expected.alias("expected"),
        residual.alias("residual"),
    )


def with_totals(years: DataFrame) -> DataFrame:
    """Add the ``TOTALS``: young, females, males, all animals, and fawns and bucks per doe."""
    females = col("females")
    ratios = {
        "yf": guarded_ratio(col("young"), females),
        "mf": guarded_ratio(col("males"), females),
    }
    return years.withColumns(class_totals()).withColumns(ratios)


def with_growth(totals: DataFrame, herd_keys: Sequence[str] = HERD) -> DataFrame:
    """Add year-over-year ``growth`` and ``log_growth``. A herd's first year has growth 1 and a null log."""
    herd_window = Window.partitionBy(*herd_keys).orderBy("yr")
    ratio = guarded_ratio(col("total"), lag("total").over(herd_window))
    growth = when(lag("yr").over(herd_window).isNull(), 1.0).otherwise(ratio)
    return totals.withColumns({"growth": growth, "log_growth": log(ratio)})


def mean_growth(growth: DataFrame, herd_keys: Sequence[str] = HERD) -> DataFrame:
    """Compute each herd's geometric mean growth after its first year, or null if any such year lacks ``log_growth``."""
    summary = growth.groupBy(*herd_keys).agg(
        (count("*") - 1).cast("int").alias("n_steps"),
        count("log_growth").cast("int").alias("n_defined"),
        exp(avg("log_growth")).alias("mean_growth"),
    )
    return summary.withColumn(
        "mean_growth", when(col("n_defined") == col("n_steps"), col("mean_growth"))
    )
