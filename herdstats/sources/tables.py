"""The input tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "collar_sheets": (
        "file_id bigint, folder string, file_name string, layout string, species string, "
        "age_class string, sex string, uploaded_at timestamp, csv_text string"
    ),
    "herds": (
        "dau_id bigint, study_id bigint, species string, first_yr int, fawn_f double, fawn_m double, "
        "juv_f double, juv_m double, adult_f double, adult_m double"
    ),
    "game_units": "unit_code string, dau_id bigint, unit_name string",
    "winter_index": "dau_id bigint, yr int, wsi double",
    "collar_animals": (
        "animal_id bigint, unit_code string, species string, sex int, age_class string, "
        "captured_on date, frequency string, latitude double, longitude double"
    ),
    "collar_checks": (
        "check_id bigint, animal_id bigint, unit_code string, checked_on date, status int, "
        "observer string, remarks string, received_at timestamp"
    ),
    "herd_surveys": (
        "survey_id bigint, revision int, dau_id bigint, yr int, young int, female int, male int, "
        "classified int, remarks string, received_at timestamp"
    ),
    "harvest_reports": (
        "report_id bigint, unit_code string, yr int, age int, sex int, harvested bigint, "
        "received_at timestamp"
    ),
    "field_estimates": (
        "estimate_id bigint, kind string, dau_id bigint, yr int, age int, sex int, mean double, tau double"
    ),
    "rate_priors": "study_id bigint, kind string, age int, sex int, mean double, tau double",
    "model_runs": (
        "run_id bigint, study_id bigint, model_family string, model_variant string, first_yr int, "
        "last_yr int, remarks string, submitted_at timestamp"
    ),
    "model_draws": (
        "run_id bigint, draw int, term string, outcome int, dau_id bigint, yr int, mon int, age int, "
        "sex int, val double"
    ),
    "analyst_matrices": (
        "matrix_id bigint, study_id bigint, model_family string, model_variant string, starts_on date, "
        "submitted_at timestamp"
    ),
    "matrix_daus": "matrix_id bigint, dau_index bigint, dau_id bigint, wsi array<double>",
    "matrix_rows": (
        "row_id bigint, matrix_id bigint, dau_index bigint, sex int, first_occ int, last_occ int, eh array<int>"
    ),
}


class Tables:
    """Attribute access to a folder with one Parquet file or directory per input table: ``Tables(spark, folder).herds``.

    Tables are loaded lazily, so only those that a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"There is no input table named {name}")
        table = self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )
        setattr(self, name, table)
        return table
