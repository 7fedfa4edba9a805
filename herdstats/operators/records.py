"""Build capture, monitoring and fate records from collar sheet lines and map them to the database layouts."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    date_format,
    explode,
    first,
    get,
    greatest,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
)

from herdstats.functions.numeric import lookup
from herdstats.functions.text import MISSING, RECORD_DATE_FORMAT, sheet_date
from herdstats.models import (
    ALIVE,
    DEAD_OTHER,
    DEATH_STATUSES,
    HARVESTED,
    SEX_LABELS,
    SEXES,
)
from herdstats.operators.distribution import colocate_small_groups, with_row_number
from herdstats.operators.sheets import (
    ANIMAL,
    CENSORED_PATTERN,
    INPUT_ORDER,
    LEGACY,
    LINE_DETAILS,
    LINE_ORDER,
    unpivot_encounters,
    fate_columns,
    get_max_encounters,
)

# Database values for the collection types, and for the fate of an animal that is not known to be dead.
CAPTURE = "Deer Capture"
MONITORING = "Deer Monitoring"
MORTALITY = "Deer Mortality"
FATE_ALIVE = "Alive"

# The columns of the two database layouts, in database order.
LEGACY_COLUMNS = (
    "Date Time Species Id Frequency Status Fate Capture_Unit Monitoring_Unit Fate_Unit Ageclass Age "
    "Capture_Type Censored Dead Sex Weight HoofGrowth DeathEvidence Cause_of_Death Observer Region DAU "
    "Latitude Longitude CollectionType Comments Frequency2"
).split()
V2_COLUMNS = (
    "UniqueID ID Date1 Species Id1 Frequency Status Fate MortSigHeard Capture_Unit Monitoring_Unit Ageclass "
    "Sex Age Censored Dead Fate_Unit Weight HoofGrowth Observer DAU DeathEvidence Comments Latitude "
    "Longitude CollectionType Source"
).split()

_LABEL_COLUMNS = ("freq", "unit_code", "species", "age_class", "sex")


class CausePatterns(NamedTuple):
    """Substrings that classify a lowercase cause as harvest or other known mortality. ``other`` takes precedence."""

    harvest: str = "harv"
    other: str = "ther"


def _label_records(records: DataFrame, patterns: CausePatterns) -> DataFrame:
    """Derive the status, censored flag and collection type of numbered records.

    ``dead`` must be non-null only on each animal's last record.
    """
    dead, cause = col("dead"), col("cause")
    status = (
        when(dead & cause.contains(patterns.other), DEAD_OTHER)
        .when(dead & cause.contains(patterns.harvest), HARVESTED)
        .otherwise(col("status"))
    )
    collection_type = (
        when(col("seq") == 1, CAPTURE)
        .when(dead.isNull(), MONITORING)
        .otherwise(MORTALITY)
    )
    return records.select(
        *ANIMAL,
        col("seq").cast("int"),
        "record_date",
        status.alias("status"),
        cause,
        dead,
        (~dead).alias("censored"),
        collection_type.alias("collectiontype"),
        *_LABEL_COLUMNS,
        "latitude",
        "longitude",
    )


def _last_legacy_records(lines: DataFrame) -> DataFrame:
    """Return each animal's last observation and fate, aggregating its lines without unpivoting them."""

    def build_observation(status: Column, idx: Column) -> Column:
        date = get("dates", idx)
        sort_keys = (
            date.isNull().alias("undated"),
            date.alias("seen_on"),
            "file_name",
            idx.alias("at"),
            "row_no",
            "file_id",
        )
        return when(status.isNotNull(), struct(*sort_keys, status.alias("status")))

    last_observation = array_max(transform("statuses", build_observation))
    line_summary_cols = {
        "last": last_observation,
        "n_seen": size(array_compact("statuses")),
    }
    animals = (
        lines.filter("kept")
        .withColumns(line_summary_cols)
        .groupBy(*ANIMAL)
        .agg(
            F.max("last").alias("last"),
            max_by(struct(*_LABEL_COLUMNS), "last").alias("labels"),
            greatest(F.sum("n_seen"), lit(2)).alias("seq"),
            *fate_columns(),
        )
    )
    legacy_fate_cols = "cause", col("dead_legacy").alias("dead")
    return animals.select(
        *ANIMAL, "seq", "last.seen_on", "last.status", "labels.*", *legacy_fate_cols
    )


def build_legacy_records(
    lines: DataFrame,
    patterns: CausePatterns = CausePatterns(),
    largest: int | None = None,
) -> DataFrame:
    """Build one record per observation, including duplicates.

    An animal's first record is its capture and its last holds its fate. A single observation is duplicated to serve
    as both. ``largest`` is a known upper bound on ``get_max_encounters``.
    """
    largest = get_max_encounters(lines) if largest is None else largest
    lines = colocate_small_groups(lines, ANIMAL, largest)
    observations = unpivot_encounters(lines).filter(col("status").isNotNull())
    numbered = with_row_number(
        observations.select(
            *ANIMAL, *INPUT_ORDER, *_LABEL_COLUMNS, "seen_on", "status"
        ),
        ANIMAL,
        [asc_nulls_last("seen_on"), *INPUT_ORDER],
        largest,
    )
    position = col("position")
    group_size = col("group_size")
    earlier_records = numbered.filter(
        (position < group_size) | (group_size == 1)
    ).withColumn("seq", position)
    records = earlier_records.unionByName(
        _last_legacy_records(lines), allowMissingColumns=True
    )
    null_coord = lit(None).cast("double")
    extra_cols = {
        "record_date": date_format("seen_on", RECORD_DATE_FORMAT),
        "latitude": null_coord,
        "longitude": null_coord,
    }
    return _label_records(records.withColumns(extra_cols), patterns)


def extract_captures(lines: DataFrame) -> DataFrame:
    """Aggregate the output of ``parse_animal_lines`` to one row per observed animal.

    Each row has the animal's fate, plus the details and ``capture_cause`` from its first line.
    """
    first_line = min_by(
        struct(*LINE_DETAILS, col("cause").alias("capture_cause")), struct(*LINE_ORDER)
    )
    animals = (
        lines.filter("kept")
        .groupBy(*ANIMAL)
        .agg(first_line.alias("line"), *fate_columns())
    )
    return animals.select(*ANIMAL, "line.*", "cause", "dead_v2")


def build_v2_records(
    lines: DataFrame,
    patterns: CausePatterns = CausePatterns(),
    largest: int | None = None,
) -> DataFrame:
    """Build a capture record from each animal's first line, followed by one record per observed date.

    Deduplication keeps the first row for each date, even if its status is null. If an animal has only one
    observation, its capture is repeated as a monitoring record before it. Deduplication runs first, so each
    animal's window has one row per date.
    """
    lines = colocate_small_groups(
        lines, ANIMAL, get_max_encounters(lines) if largest is None else largest
    )
    captures = extract_captures(lines).withColumns(
        {"status": lit(ALIVE), "copy": lit(0)}
    )
    dedup_window = Window.partitionBy(*ANIMAL, "seen_on").orderBy(*INPUT_ORDER)
    observations = (
        unpivot_encounters(lines)
        .select(
            *ANIMAL,
            *_LABEL_COLUMNS,
            "seen_on",
            "status",
            row_number().over(dedup_window).alias("copy"),
        )
        .filter((col("copy") == 1) & col("status").isNotNull())
    )

    animal_window = Window.partitionBy(*ANIMAL).orderBy(
        "copy", asc_nulls_last("seen_on")
    )
    unbounded_window = animal_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    records = captures.unionByName(observations, allowMissingColumns=True).withColumns(
        {
            "position": row_number().over(animal_window),
            "size": count("*").over(unbounded_window),
            "cause": first("cause").over(unbounded_window),
            "dead": first("dead_v2").over(unbounded_window),
        }
    )

    position = col("position")
    cause = col("cause")
    from_capture = position == 1
    is_capture = col("seq") == 1
    is_last = ~from_capture & (position == col("size"))
    end_seq = position + (col("size") == 2).cast("int")
    is_alive = coalesce(cause.contains(CENSORED_PATTERN), col("status") == ALIVE)
    fate = when(is_alive, FATE_ALIVE).otherwise(cause)
    observed_on = date_format("seen_on", RECORD_DATE_FORMAT)
    records = records.withColumn(
        "seq", explode(sequence(when(from_capture, 1).otherwise(end_seq), end_seq))
    )
    records = records.withColumns(
        {
            "record_date": when(from_capture, col("capture_date")).otherwise(
                observed_on
            ),
            "cause": when(is_capture, col("capture_cause")).when(is_last, fate),
            "dead": when(is_last, col("dead")),
            "latitude": when(is_capture, col("latitude")),
            "longitude": when(is_capture, col("longitude")),
        }
    )
    return _label_records(records, patterns)


def build_all_records(lines: DataFrame, largest: int | None = None) -> DataFrame:
    """Build the records for every animal, using the rules for its layout."""
    is_legacy = col("layout") == LEGACY
    legacy_records = build_legacy_records(lines.filter(is_legacy), largest=largest)
    return legacy_records.unionByName(
        build_v2_records(lines.filter(~is_legacy), largest=largest)
    )


def _to_database_layout(
    records: DataFrame, column_names: list[str], **exprs: Column
) -> DataFrame:
    passthrough_cols = (
        "species",
        "status",
        "censored",
        "dead",
        "sex",
        "latitude",
        "longitude",
        "collectiontype",
    )
    exprs |= {name: col(name) for name in passthrough_cols}
    exprs |= {
        "frequency": col("freq"),
        "capture_unit": col("unit_code"),
        "ageclass": col("age_class"),
    }
    null_string = lit(None).cast("string")
    columns = [
        exprs.get(name, null_string).alias(name)
        for name in map(str.lower, column_names)
        if name != "id"
    ]
    return records.select("folder", col("animal_tag").alias("id"), "seq", *columns)


def to_legacy_layout(records: DataFrame) -> DataFrame:
    """Map records to ``folder``, ``id``, ``seq`` and the remaining legacy database columns, with lowercase names."""
    label = concat(coalesce("freq", lit(MISSING)), lit(" ( "), "animal_tag", lit(" )"))
    return _to_database_layout(
        records,
        LEGACY_COLUMNS,
        date=col("record_date"),
        cause_of_death=col("cause"),
        frequency2=label,
    )


def to_v2_layout(records: DataFrame) -> DataFrame:
    """Map records to ``folder``, ``id``, ``seq`` and the remaining v2 database columns, with lowercase names."""
    tag = col("animal_tag")
    return _to_database_layout(
        records,
        V2_COLUMNS,
        uniqueid=tag,
        id1=tag,
        date1=col("record_date"),
        fate=col("cause"),
    )


def build_animal_register(records: DataFrame) -> DataFrame:
    """Build an animal register from capture records. ``animal_id`` is a struct of folder, layout and tag."""
    animal_id = struct(*ANIMAL).alias("animal_id")
    sex = lookup("sex", dict(zip(SEX_LABELS, SEXES))).alias("sex")
    return records.filter(col("seq") == 1).select(
        animal_id, "unit_code", sex, "latitude", "longitude"
    )


def records_as_checks(records: DataFrame) -> DataFrame:
    """Convert records to collar checks. A death indicated only by its cause also gets a death status."""
    status = col("status")
    check_status = (
        when(status == HARVESTED, HARVESTED)
        .when(col("dead") | status.isin(*DEATH_STATUSES), DEAD_OTHER)
        .when(status == ALIVE, ALIVE)
    )
    return records.select(
        struct(*ANIMAL).alias("animal_id"),
        col("seq").alias("check_id"),
        sheet_date(col("record_date")).alias("checked_on"),
        check_status.alias("status"),
    )
