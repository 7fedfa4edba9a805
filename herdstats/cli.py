"""The command line: ``python -m herdstats <job> --data-dir ... --output-dir ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from herdstats.jobs import discover_jobs
from herdstats.operators.sheets import LAYOUTS, SEX_COLUMN
from herdstats.plans.sheets import convert_folder
from herdstats.session import build_session
from herdstats.sources.workspace import write_table
from herdstats.streaming.streams import watch_folder

# Jobs that read folders of sheets instead of tables and write their own output.
FOLDER_JOBS = (convert_folder, watch_folder)

# argparse settings, keyed by job parameter name.
OPTIONS = {
    "data_dir": {"help": "the folder of input tables"},
    "output_dir": {
        "help": "the folder to write to; an incremental or long job resumes from what it finds there"
    },
    "path": {"help": "a folder of sheets, one sheet, or a glob of either"},
    "layout": {"choices": LAYOUTS},
    "species": {},
    "age_class": {"help": "the age class at capture"},
    "sex": {"help": "the sex of all animals, unless the layout is mixed"},
    "sex_column": {
        "help": f"the column with each animal's sex in a mixed sheet (default: {SEX_COLUMN})"
    },
    "variant": {"help": "the model variant to fit"},
    "variants": {"nargs": "+", "help": "the model variants to fit (default: all)"},
    "families": {
        "nargs": "+",
        "help": "the model families among kf, ms and comp (default: all)",
    },
    "log_recruitment_range": {
        "type": float,
        "nargs": 2,
        "help": "the bounds of the prior of log recruitment",
    },
    "variants_per_batch": {
        "type": int,
        "help": "how many variants to fit between two commits",
    },
    "sd": {"type": float, "help": "the sd at which all effects are held"},
    "sd_sets": {"type": int, "help": "at how many sets of sds each model is refitted"},
    "resamples": {"type": int},
    "percentages": {
        "type": int,
        "nargs": "+",
        "help": "future harvests, in percent of the last recorded one",
    },
    "years_ahead": {"type": int},
    "first_month": {
        "type": int,
        "choices": range(1, 13),
        "help": "the calendar month that starts the season",
    },
    "n_occasions": {
        "type": int,
        "choices": range(1, 13),
        "help": "the number of months in the season",
    },
    "last_observed_yr": {
        "type": int,
        "help": "the last year whose harvest is an observation rather than a plan",
    },
    "planned_harvests": {
        "help": "a Parquet table of planned harvests (default: the reported ones)"
    },
    "max_rhat": {
        "type": float,
        "help": "the R-hat above which a node is reported as drifting",
    },
    "max_distance_km": {
        "type": float,
        "help": "how near a placed capture must be to lend an animal its herd",
    },
    "files_per_batch": {
        "type": int,
        "help": "the most files that one micro-batch reads",
    },
    "poll_seconds": {
        "type": float,
        "help": "keep running, and look for new files this often",
    },
    "year_start_month": {
        "type": int,
        "choices": range(1, 13),
        "help": "the calendar month that starts a model year",
    },
}


def _add_job(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    job_parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    job_parser.set_defaults(job=job)
    job_parser.add_argument("--output-dir", required=True, **OPTIONS["output_dir"])
    for option, parameter in inspect.signature(job).parameters.items():
        if option in OPTIONS and option != "output_dir":
            flag = "--" + option.replace("_", "-")
            required = parameter.default is parameter.empty
            job_parser.add_argument(
                flag, required=required, default=argparse.SUPPRESS, **OPTIONS[option]
            )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="herdstats", description="Wildlife population analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in sorted(
        {**discover_jobs(), **{job.__name__: job for job in FOLDER_JOBS}}.items()
    ):
        _add_job(subparsers, name, job)
    args = vars(parser.parse_args(argv))
    job, output_dir = args.pop("job"), args["output_dir"]

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job_params = inspect.signature(job).parameters
    result = job(
        build_session(),
        **{name: value for name, value in args.items() if name in job_params},
    )
    if job not in FOLDER_JOBS:
        write_table(result, f"{output_dir}/result")
