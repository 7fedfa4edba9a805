"""Edge-case input tables that satisfy only their key constraints. All rows, valid or corrupt, are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from itertools import count, product

NULL_AND_NON_FINITE = (None, math.nan, math.inf, -math.inf)
YEARS = range(2019, 2023)

# Study 4 has a herd but no field data. Runs also reference study 9, and units herd 99, neither of which exists.
STUDY_HERDS = {1: (11, 12, 13), 2: (21, -22), 3: (2**40,), 4: (41,)}
HERDS = [dau for herds in STUDY_HERDS.values() for dau in herds][:-1]
UNITS = {f"U{dau}{suffix}": dau for dau in HERDS for suffix in "AB"} | {
    "NOWHERE": None,
    "GONE": 99,
}

RUNS = [
    (1, "kf", "feSex_mreTime_dreSpace_wsi", 2019, 2021),
    (1, "kf", "cSex_cTime_cSpace_nCov", 2019, 2021),
    (2, "kf", "cSex_mreTime_cSpace_wsi", 2020, 2022),
    (3, "kf", "FESEX_dreSpace", 2020, 2020),
    (4, "kf", "feSex_cTime_cSpace_nCov", 2020, 2021),
    (9, "kf", "feSex_mreTime_dreSpace_nCov", 2020, 2021),
    (1, "kf", "cSex_mreTime_cSpace_nCov", 2021, 2019),
    (1, "ms", "feSex_mreTime_dreSpace_wsi", 2020, 2021),
    (2, "ms", "cSex_cTime_dreSpace_wsi", 2019, 2022),
    (3, "ms", "", 2021, 2021),
    (4, "ms", "feSex_cTime_cSpace_nCov", 2021, 2021),
    (1, "comp", "tT_dD", 2019, 2022),
    (1, "comp", "cT_cD", 2019, 2022),
    (2, "comp", "feSex_wsi_cT_dD", 2020, 2021),
    (4, "comp", "tT_cD", 2020, 2021),
    (1, "ipm", "sR_tjS_saS", 2019, 2022),
    (1, "ipm", "tR_sjS_taS", 2019, 2022),
    (2, "ipm", "sR_tR_sjS_tjS_saS_taS", 2020, 2023),
    (3, "ipm", "cR_cjS_caS", 2020, 2020),
    (4, "ipm", "cR_cjS_taS", 2019, 2021),
    (9, "ipm", "sR_cjS_caS", 2019, 2021),
    (1, "KF", "cSex_cTime_cSpace_nCov", 2019, 2021),
]


class _EdgeCaseRandom(random.Random):
    def spoil(self, value, *replacements, chance: float = 0.04):
        return self.choice(replacements) if self.random() < chance else value

    def instant(self) -> datetime:
        """Return a timestamp within an hour of a UTC year boundary, to expose time zone bugs."""
        return datetime(self.choice((2021, 2022)), 1, 1, tzinfo=UTC) + timedelta(
            minutes=self.randint(-60, 60)
        )


def _make_sheet_text(rng: _EdgeCaseRandom, n_id_columns: int) -> str:
    choices = {
        "Animal_ID": [
            "7",
            "007",
            "A1",
            "a1",
            "A1 ",
            "ñ2",
            'x"y',
            "B,2",
            "",
            "NA",
            *map(str, range(20, 30)),
        ],
        "Freq": ["150.100", "", "NA"],
        "Unit": ["U11A", "U11A", "U21B", "u11a", "GONE", ""],
        "CaptureDate": [
            "1/3/2019",
            "10/01/2018",
            "X6.5.2019",
            "2019-01-03",
            "2/30/2019",
            "spring",
            "",
        ],
        "COD": [
            *[""] * 14,
            "Harvest",
            "Other",
            "Weather",
            "CENSORED",
            "Alive",
            "PRÉDATION",
            "harv, other",
            " ",
        ],
        "Latitude": ["44.5", "-3", ".5", "44.5°N", "NaN", "Infinity", "1d", ""],
        "Longitude": ["-103.25", "+7.", "1.2.3", "NA"],
        "sex": ["f", "f", "m", "F", "f ", ""],
    }
    dates = [
        f"{month}/15/{year}" for year in (2019, 2020) for month in (1, 2, 6, 11, 12)
    ]
    dates += [
        "01/15/2019",
        "X2.15.2019",
        "6-15.2020",
        "2/29/2019",
        "2/29/2020",
        "1/15/19",
        "1/1/0000",
    ]
    dates += ["Notes", "", "NA"]
    header = [
        *list(choices)[:n_id_columns],
        *rng.choices(dates, k=rng.choice((0, 1, 3, 6))),
    ]
    rng.shuffle(header)
    codes = ["10"] * 8 + ["0"] * 8
    codes += [
        "11",
        "00",
        "010",
        " 10 ",
        "\t10",
        "2",
        "3",
        "12",
        "-10",
        "10.0",
        "9" * 10,
        "?",
        "",
    ]
    lines = [header]
    for _ in range(rng.randint(0, 12)):
        fields = [rng.choice(choices.get(name, codes)) for name in header]
        lines += [
            rng.spoil(fields, fields[:-2], [*fields, "10"], [], [" "], chance=0.2)
        ] * rng.choice((1, 1, 1, 2))

    def format_field(field: str) -> str:
        needs_quotes = "," in field or '"' in field or rng.random() < 0.1
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    newline = rng.choice(("\n", "\r\n"))
    prefix = rng.choice(("", newline))
    return (
        prefix
        + newline.join(",".join(map(format_field, line)) for line in lines)
        + rng.choice(("", newline))
    )


def _make_sheets(rng: _EdgeCaseRandom) -> list[tuple]:
    id_header = "Animal_ID,Freq,Unit,CaptureDate,COD"
    files = [
        (folder, f"{name}{layout}", layout, _make_sheet_text(rng, n_id_columns))
        for folder in ("east", "../we st", "_hidden/[é]:x=1")
        for layout, n_id_columns in (("legacy", 5), ("v2", 7), ("mixed", 8))
        for name in ("a.csv.", "B csv*", "_é#%20.csv", "/.csv")
    ]
    files += [
        ("east", "upper.CSV", "legacy", f"{id_header},1/1/2020\n1,,,,,10"),
        ("east", "null.csv", "v2", None),
        ("east", "nothing.csv", "legacy", ""),
        ("east", "blank.csv.gz", "mixed", "\r\n\n"),
        ("east", "twice.csv", "legacy", f"{id_header},COD,1/1/2020\n1,,,,,,10"),
        ("east", "short.csv", "v2", f"{id_header},1/1/2020\n1,,,,,10"),
        (
            "east",
            "layout.csv",
            "V2",
            f"{id_header},Latitude,Longitude,1/1/2020\n1,,,,,,,10",
        ),
        (
            "",
            "csv",
            "legacy",
            f"{id_header},Latitude,sex,1/1/2020\n1,,,,{'long cause ' * 5000},10,11,10",
        ),
    ]
    labels = (
        ("Mule Deer", "mule deer", None),
        ("yoy", "adult", "Adult", None),
        ("f", "m", None),
    )
    return [
        (file_id, folder, name, layout, *map(rng.choice, labels), rng.instant(), text)
        for file_id, (folder, name, layout, text) in enumerate(files, start=-3)
    ]


def _make_collars(rng: _EdgeCaseRandom) -> tuple[list, list]:
    animals = []
    checks = []
    check_ids = iter(rng.sample(range(-5000, 5000), 10_000))
    for animal_id in range(-5, 150):
        unit = rng.choice([*UNITS, "u11a", None])
        day = date(2019, 1, 1) + timedelta(rng.randint(0, 900))
        sex = rng.spoil(rng.randint(1, 2), None, 9)
        age = rng.choice(("yoy", "juv", "adult", "Adult", None))
        # Study 3 has no males.
        sex = 1 if UNITS.get(unit) in STUDY_HERDS[3] else sex
        captured_on = rng.spoil(day, None, date(2020, 10, 1), chance=0.2)
        if animal_id < 145:
            frequency = ("150.1", "150.100", "150.1", "", None)[animal_id % 5]
            animals.append((animal_id, unit, None, sex, age, captured_on, frequency))
        for _ in range(rng.randint(0, 16)):
            day = min(
                day + timedelta(rng.choice((0, 0, 1, 30, 30, 30, 31, 100))),
                date(2022, 12, 31),
            )
            status = rng.spoil(1, None, None, 0, 2, 3, 4, -1, chance=0.2)
            fields = (
                rng.spoil(animal_id, None),
                rng.spoil(unit, None, ""),
                rng.spoil(day, None),
                status,
            )
            checks += [
                (next(check_ids), *fields, "crew", None, rng.instant())
            ] * rng.choice((1, 1, 1, 3))
    return animals, checks


def _make_surveys(rng: _EdgeCaseRandom) -> list[tuple]:
    surveys = []
    for survey_id in range(150):
        for revision in rng.sample(range(1, 6), rng.randint(1, 3)):
            counts = rng.spoil(
                [rng.randint(0, 30) for _ in range(3)], [0, 0, 0], [4, 0, 1], chance=0.1
            )
            total = rng.spoil(sum(counts), None, 1)
            herd_year = (
                rng.spoil(rng.choice(HERDS[1:]), None, 99),
                rng.spoil(rng.choice((2019, 2020, 2022)), None),
            )
            counts = [rng.spoil(number, None, -1, 2**31 - 1) for number in counts]
            surveys += [
                (survey_id, revision, *herd_year, *counts, total, None, rng.instant())
            ] * rng.choice((1, 1, 2))
    return [*surveys, (900, 1, 21, 2021, 3, 0, 2, 5, None, rng.instant())]


def _make_harvest_reports(rng: _EdgeCaseRandom) -> list[tuple]:
    reports, report_ids = [], count()
    for unit, year, age, sex in product([*UNITS, None], YEARS, (1, 2, 3), (1, 2)):
        # Herd 13 has a year with an unreported class, and herd 12's harvest exceeds its population.
        if (UNITS.get(unit), year, age, sex) != (13, 2020, 3, 2):
            fields = (
                year,
                age,
                sex,
                rng.randint(0, 150 if UNITS.get(unit) == 12 else 9),
            )
            fields = (
                [rng.spoil(value, None, -1) for value in fields]
                if str(unit).endswith("B")
                else fields
            )
            reports += [(next(report_ids), unit, *fields, rng.instant())] * rng.choice(
                (1, 1, 2)
            )
    return reports


def _make_estimates(rng: _EdgeCaseRandom) -> list[tuple]:
    baselines = {"n": (900, 1e-4), "yf": (1, 50), "mf": (0.5, 90)}
    baselines |= {"s": (0.7, 99), "h": (0.1, 400), "o": (0.2, 2), "S": (1, 1)}
    estimates = []
    for estimate_id in range(400):
        kind = rng.choice(list(baselines))
        mean = baselines[kind][0] * rng.uniform(0.8, 1.2)
        tau = baselines[kind][1] * rng.choice((1, 1, 2))
        herd_year = (
            rng.spoil(rng.choice(HERDS), None, 99),
            rng.spoil(rng.choice(YEARS), None, 2010),
        )
        age_sex = (rng.choice((None, 1, 2, 2, 3, 3)), rng.choice((None, 1, 1, 2, 2)))
        invalid_values = (*NULL_AND_NON_FINITE, 0, -1)
        mean_tau = (
            rng.spoil(mean, *invalid_values, 2, chance=0.15),
            rng.spoil(tau, *invalid_values, chance=0.1),
        )
        estimates.append((estimate_id, kind, *herd_year, *age_sex, *mean_tau))
    return estimates


def _make_priors() -> list[tuple]:
    priors = {(study, "r", 3, 1): (1.1, 25) for study in (1, 2, 3)}
    for study, age, sex in product((1, 2, 3, 4), (1, 2, 3), (1, 2)):
        priors |= {
            (study, kind, age, sex): (mean, 100)
            for kind, mean in (("s", 0.8), ("h", 0.05 * sex), ("o", 0.2))
        }
    priors |= {
        (4, "s", 2, 1): (math.nan, 1),
        (4, "h", 3, 1): (0, 1),
        (4, "o", 3, 2): (0.1, math.inf),
    }
    priors |= {
        (3, "s", 3, 1): (1.1, 50),
        (1, "r", 2, 1): (9, 9),
        (1, "S", 2, 1): (9, 9),
    }
    return [(*key, *value) for key, value in priors.items()]


def _make_nodes(family: str, herds: tuple[int, ...]) -> list[tuple]:
    """Return the nodes of all variants of a family, plus some that no variant uses, each with a typical value."""
    herds, years = (*herds, 99), range(2019, 2024)

    def expand(
        term: str,
        value: float,
        outcome=(None,),
        dau=(None,),
        yr=(None,),
        mon=(None,),
        age=(None,),
        sex=(None,),
    ):
        return [
            (term, *indexes, value)
            for indexes in product(outcome, dau, yr, mon, age, sex)
        ]

    if family == "ipm":
        nodes = expand("r_mu", 0.1) + expand(
            "n", 150, dau=herds, yr=years, age=(1, 2, 3), sex=(1, 2)
        )
        for outcome, value in enumerate((0.7, 0.1, 0.2), start=1):
            nodes += expand("base", value, [outcome], age=(2, 3), sex=(1, 2))
        for rate, sexes in (("r", [None]), ("js", [None]), ("as", (1, 2))):
            nodes += expand(
                f"{rate}_eff", 0.2, dau=(*herds, None), yr=(*years, None), sex=sexes
            ) + expand(f"sd_{rate}", 3)
        return nodes
    outcomes, months = (1, 2), range(1, 14)
    nodes = expand(
        "mu", 0.5 if family == "comp" else 3, outcomes, sex=(None, 1, 2)
    ) + expand("mu", 9, outcomes, age=[-1])
    nodes += (
        expand("wsi_eff", -0.3, outcomes)
        + expand("dau_eff", 0.3, outcomes, herds)
        + expand("yr_eff", -0.2, outcomes, yr=years)
    )
    nodes += expand("month_eff", 0.4, outcomes, yr=years, mon=months) + expand(
        "sd_month", 1, outcomes, mon=months
    )
    return nodes + expand("sd_dau", 0.5, outcomes) + expand("sd_yr", 0.5, outcomes)


def _make_draws(rng: _EdgeCaseRandom) -> list[tuple]:
    """Generate three valid draws per run (two identical), then draws with null, non-finite, extreme or missing values."""
    extremes = {
        "mu": (900, -900),
        "n": (-2, 0, 0.5, 2.5, -0.0005),
        "base": (0, -1, 1.5),
    }
    extremes |= {"r_eff": (-6,), "r_mu": (-1.5,)}
    draws = []
    for run_id, (study, family, *_) in [*enumerate(RUNS), (777, (1, "kf"))]:
        nodes = _make_nodes(family, STUDY_HERDS.get(study, ()))
        values = {
            draw: [node[-1] * rng.uniform(0.8, 1.2) for node in nodes]
            for draw in range(2, 9)
        }
        values[1] = values[2]
        for draw, (i, node) in product(values, enumerate(nodes)):
            value, term = values[draw][i], node[0]
            if draw in (4, 5):
                value = rng.spoil(
                    value, *NULL_AND_NON_FINITE, chance=0.02 if draw == 4 else 0.3
                )
            if draw in (6, 7):
                outliers = (
                    (0, -1, 100, 101)
                    if term.startswith("sd")
                    else extremes.get(term, (value,))
                )
                value = rng.spoil(value, *outliers, chance=0.05 if draw == 6 else 0.4)
            if draw < 8 or rng.random() < 0.7:
                draws.append((run_id, draw, *node[:-1], value))
    return draws


def _make_matrices(rng: _EdgeCaseRandom) -> dict[str, list[tuple]]:
    models = [
        ("kf", "feSex_mreTime_dreSpace_wsi"),
        ("ms", "cSex_cTime_dreSpace_wsi"),
        ("kf", "cSex_cTime_cSpace_wsi"),
    ]
    models += [
        ("MS", "cSex_cTime_cSpace_nCov"),
        ("ms", None),
        ("kf", "cSex_cTime_cSpace_nCov"),
    ]
    # All matrices use the same indexes. The covariate of matrix 2 ends a year early, and matrix 5 has no rows.
    strata = [
        (
            matrix,
            index,
            rng.choice((11, None)),
            [rng.gauss() for _ in range(1 if matrix == 2 else 2)],
        )
        for matrix, index in product(range(len(models)), (1, 7, -3))
    ]
    rows = []
    for row_id in range(600):
        states = ([1] * rng.randint(1, 30) + [rng.choice((2, 3, None))] + [4] * 20)[:20]
        states = [
            rng.spoil(rng.spoil(state, None, chance=0.2), 0, 1, 2, 4, 9, chance=0.02)
            for state in states
        ]
        stratum_key = rng.spoil(rng.randrange(5), 99), rng.spoil(
            rng.choice((1, 7, -3)), None, 2
        )
        span = rng.spoil(rng.randint(1, 6), None, 0, 20), rng.spoil(
            rng.randint(6, 20), None, 21, 1
        )
        rows.append(
            (
                row_id,
                *stratum_key,
                rng.spoil(rng.randint(1, 2), None, 0),
                *span,
                rng.spoil(states, None, []),
            )
        )
    return {
        "analyst_matrices": [
            (i, 1, *model, date(2019, 10, 31), rng.instant())
            for i, model in enumerate(models)
        ],
        "matrix_daus": strata,
        "matrix_rows": rows + rows[::7],
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = _EdgeCaseRandom(seed)
    animals, checks = _make_collars(rng)
    sizes = {41: (math.nan, 0, -1, 5, math.inf, 5), -22: (2, 1, 1, 0.5, 4, 1)}
    winter_index = {
        (dau, year): rng.gauss() for dau, year in product(HERDS, range(2017, 2024))
    }
    winter_index |= {(21, 2020): math.nan, (-22, 2021): None, (41, 2020): math.inf}
    return {
        "collar_sheets": _make_sheets(rng),
        "herds": [
            (
                dau,
                study,
                None,
                2020 if dau in (12, 21) else 2019,
                *sizes.get(dau, (100, 90, 80, 60, 300, 140)),
            )
            for study, herds in STUDY_HERDS.items()
            for dau in herds
        ],
        "game_units": list(UNITS.items()),
        "winter_index": [(*key, value) for key, value in winter_index.items()],
        "collar_animals": animals,
        "collar_checks": checks,
        "herd_surveys": _make_surveys(rng),
        "harvest_reports": _make_harvest_reports(rng),
        "field_estimates": _make_estimates(rng),
        "rate_priors": _make_priors(),
        "model_runs": [
            (run_id, *run, None, datetime(2024, 1, 1 + run_id // 2, tzinfo=UTC))
            for run_id, run in enumerate([*RUNS, (1, "ipm", "cR_cjS_caS", 2019, 2022)])
        ],
        "model_draws": _make_draws(rng),
        **_make_matrices(rng),
    }
