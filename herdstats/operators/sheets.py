"""Parse wide-format collar sheets into lines, long-format encounters, fates and audit results.

A sheet has one line per animal, a few ID columns and one column per check date. ``files`` is a DataFrame with
the ``collar_sheets`` schema. A file may be split into several chunks, each with the header and a ``rows_before``
offset. Headers are parsed once per chunk, and line-level values are computed before the lines are exploded into
one row per date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    lower,
    min_by,
    month,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from herdstats.functions.numeric import lookup
from herdstats.functions.text import (
    code_status,
    csv_fields,
    decimal_number,
    sheet_date,
    split_lines,
)
from herdstats.models import AGE_LABELS, ALIVE, DEAD_UNKNOWN, SEX_LABELS, SPECIES
from herdstats.operators.distribution import (
    colocate_small_groups,
    join_splittable,
    get_max_group_size,
)

LEGACY, V2, MIXED = LAYOUTS = ("legacy", "v2", "mixed")

# ID columns required in every sheet, followed by those that the v2 and mixed layouts add.
ID_COLUMNS = ("Animal_ID", "Freq", "Unit", "CaptureDate", "COD")
COORDINATE_COLUMNS = ("Latitude", "Longitude")
SEX_COLUMN = "sex"

# A cause containing this substring indicates censoring: a lost collar rather than a death.
CENSORED_PATTERN = "cens"

# Young of the year are born in May and become juveniles in October.
YOY_CAPTURE_MONTHS = (5, 9)

VERDICT_COLUMNS = ("file_id", "folder", "file_name", "verdict")
ANIMAL = ("folder", "layout", "animal_tag")
INPUT_ORDER = ("file_name", "col_no", "row_no", "file_id")
LINE_ORDER = ("file_name", "row_no", "file_id")
LINE_DETAILS = (
    "freq",
    "unit_code",
    "capture_date",
    "species",
    "age_class",
    "sex",
    "latitude",
    "longitude",
)


def validate_layout(layout: str) -> None:
    if layout not in LAYOUTS:
        raise ValueError(
            f"Expected a layout among {', '.join(LAYOUTS)}, but got {layout}"
        )


def _parse_headers(files: DataFrame, sex_column: str) -> DataFrame:
    """Add each file's validation ``verdict``, its data lines and the indexes of its ID and date columns."""
    id_columns = {
        LEGACY: ID_COLUMNS,
        V2: (*ID_COLUMNS, *COORDINATE_COLUMNS),
        MIXED: (*ID_COLUMNS, *COORDINATE_COLUMNS, sex_column),
    }
    lines = col("lines")
    header = col("header")
    ids = col("ids")
    code_indexes = transform(
        header, lambda name, idx: when(array_contains(ids, name), -1).otherwise(idx)
    )
    has_each_id_once = (size(array_intersect(header, ids)) == size(ids)) & (
        size(header) - size("code_places") == size(ids)
    )
    verdict = (
        when(~col("file_name").contains("csv"), "not_csv")
        .when(header.isNull(), "empty")
        .when((size(ids) > 0) & has_each_id_once, "ok")
        .otherwise("bad_header")
    )
    # Keep this non-null. Otherwise Spark infers a not-null filter that splits each file's text once per ID column.
    layout_ids = lookup(
        "layout", {layout: lit(list(names)) for layout, names in id_columns.items()}
    )
    layout_ids = layout_ids.otherwise(array())
    if "rows_before" not in files.columns:
        files = files.withColumn("rows_before", lit(None).cast("long"))
    return (
        files.withColumns({"lines": split_lines("csv_text"), "ids": layout_ids})
        .withColumn("header", csv_fields(get(lines, 0)))
        .withColumn("code_places", array_remove(code_indexes, -1))
        .withColumns(
            {
                "verdict": verdict,
                "id_places": transform(
                    ids, lambda name: array_position(header, name).cast("int") - 1
                ),
                "headers": transform("code_places", lambda idx: get(header, idx)),
            }
        )
        .withColumns(
            {
                "dates": transform("headers", sheet_date),
                "lines": when(col("verdict") == "ok", F.slice(lines, 2, size(lines))),
            }
        )
    )


def _id_field(fields: Column, name: str) -> Column:
    idx = (*ID_COLUMNS, *COORDINATE_COLUMNS, SEX_COLUMN).index(name)
    return get(fields, get("id_places", idx))


def validate_files(files: DataFrame, sex_column: str = SEX_COLUMN) -> DataFrame:
    """Return each file's validation ``verdict``, with row and date statistics for valid sheets."""
    parsed = _parse_headers(files, sex_column).withColumn(
        "rows", transform("lines", csv_fields)
    )
    row_stats = {
        "n_rows": size("rows"),
        "n_ragged": size(
            F.filter("rows", lambda fields: size(fields) != size("header"))
        ),
        "n_untagged": size(
            F.filter("rows", lambda fields: _id_field(fields, "Animal_ID").isNull())
        ),
    }
    header_stats = {
        "n_columns": size("headers"),
        "n_undated": size(F.filter("dates", lambda date: date.isNull())),
        "first_date": array_min("dates"),
        "last_date": array_max("dates"),
    }
    stat_cols = [
        when(col("verdict") == "ok", stat).alias(name)
        for name, stat in (row_stats | header_stats).items()
    ]
    chunk_stats = parsed.select(*VERDICT_COLUMNS, *stat_cols)
    if "rows_before" not in files.columns:
        return chunk_stats
    totals = (F.sum(name).cast("int").alias(name) for name in row_stats)
    return (
        chunk_stats.groupBy(*VERDICT_COLUMNS, *header_stats)
        .agg(*totals)
        .select(*chunk_stats.columns)
    )


def classify_files(files: DataFrame, sex_column: str = SEX_COLUMN) -> DataFrame:
    """Return each file's ``verdict``: 'ok' for a valid sheet, otherwise 'not_csv', 'empty' or 'bad_header'."""
    return (
        _parse_headers(files, sex_column)
        .filter(col("rows_before").isNull())
        .select(*VERDICT_COLUMNS)
    )


def rejected_files(files: DataFrame, sex_column: str = SEX_COLUMN) -> DataFrame:
    """Return the files that are not valid sheets, with the rejection reason."""
    # Use a generator because Spark would push a filter below the projections and repeat the parsing.
    reason = explode(array_remove(array("verdict"), "ok"))
    return classify_files(files, sex_column).withColumn("verdict", reason)


def sheet_lines(files: DataFrame, sex_column: str = SEX_COLUMN) -> DataFrame:
    """Parse each sheet into one row per data line, using that sheet's own header."""
    sheet_cols = (
        "file_id",
        "folder",
        "file_name",
        "layout",
        "species",
        "age_class",
        "headers",
        "dates",
    )
    fields = col("fields")
    # Filters pushed below a projection repeat its parsing. An outer generator adds no inferred filter and blocks
    # pushdown of later filters.
    return (
        _parse_headers(files, sex_column)
        .select("*", posexplode_outer("lines").alias("at", "line"))
        .dropna(subset="at")
        .withColumn("fields", explode(array(csv_fields(col("line")))))
        .select(
            *sheet_cols,
            (zeroifnull("rows_before") + col("at") + 1).cast("int").alias("row_no"),
            _id_field(fields, "Animal_ID").alias("animal_tag"),
            _id_field(fields, "Freq").alias("freq"),
            _id_field(fields, "Unit").alias("unit_code"),
            _id_field(fields, "CaptureDate").alias("capture_date"),
            _id_field(fields, "COD").alias("cod"),
            decimal_number(_id_field(fields, "Latitude")).alias("latitude"),
            decimal_number(_id_field(fields, "Longitude")).alias("longitude"),
            when(col("layout") == MIXED, _id_field(fields, SEX_COLUMN))
            .otherwise(col("sex"))
            .alias("sex"),
            transform("code_places", lambda idx: get(fields, idx)).alias("codes"),
        )
    )


def parse_status_codes(lines: DataFrame) -> DataFrame:
    """Drop lines without an animal tag, parse the codes into ``statuses`` and lowercase the cause."""
    return lines.filter(col("animal_tag").isNotNull()).select(
        *ANIMAL,
        *LINE_ORDER,
        *LINE_DETAILS,
        lower("cod").alias("cause"),
        "dates",
        transform("codes", code_status).alias("statuses"),
    )


def parse_animal_lines(files: DataFrame, sex_column: str = SEX_COLUMN) -> DataFrame:
    """Parse files into lines with statuses, flagged as ``kept`` if the animal has any status in the same file."""
    has_status = array_max("statuses").isNotNull()
    window = Window.partitionBy("file_id", "animal_tag")
    return parse_status_codes(sheet_lines(files, sex_column)).withColumn(
        "kept", bool_or(has_status).over(window)
    )


def unpivot(lines: DataFrame) -> DataFrame:
    """Unpivot parsed lines to one row per line and date column, with ``col_no``, ``seen_on`` and ``status``."""
    cells = lines.select(
        "*", posexplode_outer("statuses").alias("at", "status")
    ).dropna(subset="at")
    dated_cells = cells.withColumns(
        {"col_no": col("at") + 1, "seen_on": get("dates", col("at"))}
    )
    return dated_cells.drop("at", "dates", "statuses")


def unpivot_encounters(lines: DataFrame) -> DataFrame:
    """Unpivot the output of ``parse_animal_lines``, excluding lines whose animal is never observed in that file."""
    return unpivot(lines.filter("kept").drop("kept"))


def get_max_encounters(lines: DataFrame) -> int:
    """Return the maximum number of encounters for any one animal."""
    return get_max_group_size(lines, ANIMAL, size("statuses"))


def dropped_animals(lines: DataFrame) -> DataFrame:
    """Return the animals listed in a file with no observations, flagging those observed in another file."""
    file_counts = lines.groupBy("file_id", *ANIMAL, "kept").agg(
        F.count("*").cast("int").alias("n_rows")
    )
    kept_flags = file_counts.groupBy(*ANIMAL).agg(
        bool_or("kept").alias("kept_elsewhere")
    )
    return (
        file_counts.filter(~col("kept"))
        .transform(join_splittable, kept_flags, ANIMAL)
        .select("file_id", "animal_tag", "folder", "layout", "n_rows", "kept_elsewhere")
    )


def find_conflicting_occasions(lines: DataFrame) -> DataFrame:
    """Find dates where an animal's duplicate rows differ in status, and report what keeping the first would lose."""
    status = col("status")
    occasions = (
        unpivot_encounters(
            colocate_small_groups(lines, ANIMAL, get_max_encounters(lines))
        )
        .filter(col("seen_on").isNotNull())
        .groupBy(*ANIMAL, "seen_on")
        .agg(
            F.count("*").cast("int").alias("n_rows"),
            count_distinct("file_id").cast("int").alias("n_files"),
            F.min(struct(*INPUT_ORDER, "status")).alias("first"),
            (
                (F.min(status) < F.max(status))
                | F.count(status).between(1, F.count("*") - 1)
            ).alias("differ"),
            (bool_or(status == ALIVE) & bool_or(status == DEAD_UNKNOWN)).alias(
                "alive_and_dead"
            ),
        )
    )
    return occasions.filter("differ").select(
        *ANIMAL,
        "seen_on",
        "n_rows",
        "n_files",
        col("first.file_id").alias("kept_file_id"),
        col("first.status").alias("kept_status"),
        col("first.status").isNull().alias("hidden"),
        "alive_and_dead",
    )


def fate_columns() -> list[Column]:
    """Return aggregates over an animal's lines for its first ``cause`` and its death flag under each rule.

    The legacy rule treats any cause as a death. The v2 rule does too, unless any cause indicates censoring.
    """
    cause = col("cause")
    has_cause = F.count(cause) > 0
    return [
        min_by(cause, when(cause.isNotNull(), struct(*LINE_ORDER))).alias("cause"),
        has_cause.alias("dead_legacy"),
        (has_cause & (count_if(cause.contains(CENSORED_PATTERN)) == 0)).alias(
            "dead_v2"
        ),
    ]


def _dates_where(predicate) -> Column:
    return zip_with(
        "dates", "statuses", lambda date, status: when(predicate(status), date)
    )


def animal_fates(lines: DataFrame) -> DataFrame:
    """Return each animal's cause, fate under both rules and last observation date."""
    kept_lines = lines.filter("kept").withColumn(
        "last_seen", array_max(_dates_where(isnotnull))
    )
    return kept_lines.groupBy(*ANIMAL).agg(
        count_distinct("file_id").cast("int").alias("n_files"),
        count_distinct("cause").cast("int").alias("n_causes"),
        *fate_columns(),
        F.max("last_seen").alias("last_seen"),
    )


def audit_animals(lines: DataFrame) -> DataFrame:
    """Return one row per animal and data quality issue, with the number of affected observations."""
    status = col("status")
    fates = (
        lines.filter("kept")
        .withColumn(
            "died_on", array_min(_dates_where(lambda code: code == DEAD_UNKNOWN))
        )
        .groupBy(*ANIMAL)
        .agg(*fate_columns(), F.min("died_on").alias("died_on"))
        .withColumn(
            "dead",
            when(col("layout") == LEGACY, col("dead_legacy")).otherwise(col("dead_v2")),
        )
        .drop("cause")
    )

    def is_invalid_label(name: str, allowed_labels: tuple[str, ...]) -> Column:
        return col(name).isNull() | ~col(name).isin(*allowed_labels)

    in_season = month(sheet_date(col("capture_date"))).between(*YOY_CAPTURE_MONTHS)
    n_deaths = count_if(status == DEAD_UNKNOWN)
    issue_counts = {
        "species": count_if(is_invalid_label("species", SPECIES)),
        "age_class": count_if(is_invalid_label("age_class", AGE_LABELS)),
        "sex": count_if(is_invalid_label("sex", SEX_LABELS)),
        "code": count_if(~status.isin(DEAD_UNKNOWN, ALIVE)),
        "no_date": count_if(col("seen_on").isNull()),
        "yoy_season": count_if((col("age_class") == AGE_LABELS[0]) & ~in_season),
        "after_death": count_if((status == ALIVE) & (col("seen_on") > col("died_on"))),
        "death_without_cause": when(~bool_or("dead_legacy"), n_deaths),
        "cause_without_death": when(bool_or("dead") & (n_deaths == 0), F.count("*")),
    }
    return (
        unpivot_encounters(join_splittable(lines, fates, ANIMAL))
        .filter(status.isNotNull())
        .groupBy(*ANIMAL)
        .agg(*(count.alias(issue) for issue, count in issue_counts.items()))
        .unpivot(list(ANIMAL), list(issue_counts), "issue", "n_rows")
        .filter(col("n_rows") > 0)
    )
