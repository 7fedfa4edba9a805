"""Codes, variant switches and priors for the four model families.

A variant is named by its switches, such as ``feSex_cTime_dreSpace_wsi``. Normal priors are parameterised by mean
and precision (``tau``, the inverse variance). These definitions are shared by scoring and fitting.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

FEMALE, MALE = SEXES = (1, 2)
FAWN, JUVENILE, ADULT = AGES = (1, 2, 3)
CLASSES = tuple(product(AGES, SEXES))
HUNTED_CLASSES = tuple(product((JUVENILE, ADULT), SEXES))

# Labels used by field crews, in the same order as the codes above.
SEX_LABELS = ("f", "m")
AGE_LABELS = ("yoy", "juv", "adult")
SPECIES = ("Mule Deer", "White-tailed Deer")

# Herd table columns holding the initial population sizes, in CLASSES order.
INITIAL_SIZES = ("fawn_f", "fawn_m", "juv_f", "juv_m", "adult_f", "adult_m")

# Status codes for records and checks. ALIVE, HARVESTED and DEAD_OTHER are also encounter history states.
DEAD_UNKNOWN, ALIVE, HARVESTED, DEAD_OTHER = STATUSES = (0, 1, 2, 3)
DEATH_STATUSES = (DEAD_UNKNOWN, HARVESTED, DEAD_OTHER)
DEAD_EARLIER = 4
STATES = (ALIVE, HARVESTED, DEAD_OTHER, DEAD_EARLIER)

# Survival, harvest and other mortality, corresponding to outcomes 1 to 3.
FATES = ("s", "h", "o")

SEX_SWITCH = "feSex"
WINTER_SWITCH = "wsi"
WINTER_SLOPE_TAU = 0.001

# Every random-effect standard deviation has a uniform prior on (0, MAX_SD].
MAX_SD = 100.0

# Population model constants: the offset that keeps ratios and variances nonzero, the first-year size variance
# per assumed animal, the bounds on log recruitment, and the proportion of fawns born to each sex.
EPSILON = 0.001
INITIAL_VARIANCE = 20.0
LOG_RECRUITMENT_RANGE = (-1.0, 2.0)
FAWN_SHARE = 0.5

# Truncation bounds for each kind of field estimate.
ESTIMATE_RANGES = {
    "n": (0.0, math.inf),
    "yf": (0.0, 2.0),
    "mf": (-math.inf, math.inf),
    "s": (0.0, 1.0),
    "h": (0.0, 1.0),
    "o": (0.0, 1.0),
}


def _variant_names(*switches: tuple[str, ...]) -> tuple[str, ...]:
    return tuple("_".join(combination) for combination in product(*switches))


SURVIVAL_VARIANTS = _variant_names(
    ("cSex", "feSex"), ("cTime", "mreTime"), ("cSpace", "dreSpace"), ("nCov", "wsi")
)
COMPOSITION_VARIANTS = _variant_names(("cT", "tT"), ("cD", "dD"))
POPULATION_VARIANTS = _variant_names(
    ("cR", "sR", "tR"), ("cjS", "sjS", "tjS"), ("caS", "saS", "taS")
)
CONSTANT_RATES = "cR_cjS_caS"
SEX_AND_WINTER = "feSex_cTime_cSpace_wsi"


def select_variants(
    requested: Iterable[str] | None, available: tuple[str, ...]
) -> tuple[str, ...]:
    """Return the deduplicated requested variants, or all if None. Raise ValueError if empty or any is unknown."""
    selected = available if requested is None else tuple(dict.fromkeys(requested))
    if not selected or not set(selected) <= set(available):
        raise ValueError(
            f"Expected one or more of {', '.join(available)}, but got {list(selected)}"
        )
    return selected


@dataclass(frozen=True)
class RateFamily:
    """A multinomial-logit model with an intercept per outcome and optional herd and period effects."""

    name: str
    intercept_means: tuple[float, ...]
    intercept_tau: float
    variants: tuple[str, ...] = SURVIVAL_VARIANTS
    herd_switch: str = "dreSpace"
    period_switch: str = "mreTime"
    period_term: str = "month_eff"
    period_sd: str = "sd_month"
    monthly: bool = True

    @property
    def outcomes(self) -> range:
        return range(1, len(self.intercept_means) + 1)


KNOWN_FATE = RateFamily("kf", intercept_means=(1.5,), intercept_tau=1.0)
MULTISTATE = RateFamily("ms", intercept_means=(3.0, 1.0), intercept_tau=1.0)
COMPOSITION = RateFamily(
    "comp",
    intercept_means=(0.0, 0.0),
    intercept_tau=0.0001,
    variants=COMPOSITION_VARIANTS,
    herd_switch="dD",
    period_switch="tT",
    period_term="yr_eff",
    period_sd="sd_yr",
    monthly=False,
)
SURVIVAL_FAMILIES = (KNOWN_FATE, MULTISTATE)
RATE_FAMILIES = (*SURVIVAL_FAMILIES, COMPOSITION)
POPULATION = "ipm"


def select_families(
    requested: Iterable[str] | None, available: tuple[RateFamily, ...]
) -> list[RateFamily]:
    """Return the available families with the requested names, or all of them if ``requested`` is None."""
    names = select_variants(requested, tuple(family.name for family in available))
    return [family for family in available if family.name in names]


@dataclass(frozen=True)
class VitalEffect:
    """An optional per-herd or per-year effect on one vital rate of the population model."""

    term: str
    sex: int | None
    sd_term: str
    herd_switch: str
    year_switch: str
    limit: float = math.inf

    @property
    def name(self) -> str:
        return self.term if self.sex is None else f"{self.term}_{self.sex}"


RECRUITMENT_EFFECT = VitalEffect("r_eff", None, "sd_r", "sR", "tR", limit=5.0)
JUVENILE_EFFECT = VitalEffect("js_eff", None, "sd_js", "sjS", "tjS")
ADULT_EFFECTS = {
    sex: VitalEffect("as_eff", sex, "sd_as", "saS", "taS") for sex in SEXES
}
VITAL_EFFECTS = (RECRUITMENT_EFFECT, JUVENILE_EFFECT, *ADULT_EFFECTS.values())


def survival_effect(age: int, sex: int) -> VitalEffect:
    """Return the survival effect for an age and sex. Juveniles share one effect; adults have one per sex."""
    return JUVENILE_EFFECT if age == JUVENILE else ADULT_EFFECTS[sex]
