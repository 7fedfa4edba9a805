"""Distributed model fitting on Spark: partition herds into shards and run synchronized passes over all fits."""

import math
from collections import defaultdict
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from herdstats.fitting.newton import NO_INDEX, Model, Search, ShardSums
from herdstats.operators.distribution import join_splittable, get_task_count
from herdstats.session import ship_package
from herdstats.sources.workspace import checkpointed, scratch_table, temporary_table

NODE_SCHEMA = (
    "term string, outcome int, dau_id bigint, yr int, mon int, age int, sex int"
)
NODES_SCHEMA = f"{NODE_SCHEMA}, estimate double, se double"
COMMON_TABLES = {
    "nodes": NODES_SCHEMA,
    "adequacy": "deviance double, n_effective double",
}
STATUS_SCHEMA = "converged boolean, passes int, point array<double>"
SEARCH_OPTIONS = ("is_lead", "held_sds", "start", "tolerance", "to_mean")

# Search attributes that are persisted between Spark jobs.
STATE_SCHEMA = (
    "point array<double>, step array<double>, tilt array<double>, sds array<double>, length double, value double, "
    "passes int, tolerance double, learns_sds boolean, to_mean boolean"
)

# Shard columns that are too large to convert to Python objects.
_ARRAY_COLUMNS = ("herds", "months", "states", "sums")

# A fit that is still running after this many passes is stopped and reported as not converged.
MAX_PASSES = 2000

# Broadcast up to this many values (64 MB) to the shards between passes. Above this, the shards are shuffled.
MAX_BROADCAST_NUMBERS = 8_000_000

# Large enough to amortize task startup, and small enough to recompute cheaply if an executor is lost.
SEARCHES_PER_TASK = 500

# With this many distinct shards per task, skew stays low even if all replicas of a shard run in the same task.
BALANCED_SHARDS = 8

# Maximum shards per task in a pass over multi-shard fits. Each task pre-aggregates the sums of its shards.
SHARDS_PER_PASS_TASK = 64

# A task batches single-shard fits until their models use this much memory.
GROUP_BYTES = 32_000_000

# Arrays are summed in chunks of this length, so a task collects 2 KB from each shard of a fit.
PIECE_LENGTH = 256


def pack_shards(
    herds: DataFrame, studies: DataFrame, herds_per_shard: int, min_shards: int = 1
) -> DataFrame:
    """Hash-partition herd rows into ``herds`` arrays of up to roughly ``herds_per_shard``, joined to their study."""
    study_sizes = herds.groupBy("study_id").agg(
        count("*").cast("int").alias("n_herds"),
        greatest(ceil(count("*") / herds_per_shard), lit(min_shards)).alias("n_shards"),
        F.min("dau_id").alias("lead_herd"),
    )
    value_columns = [
        name for name in herds.columns if name not in ("study_id", "dau_id")
    ]
    packed = (
        join_splittable(herds, study_sizes, ["study_id"])
        .groupBy(
            "study_id",
            "n_herds",
            "n_shards",
            pmod(xxhash64("dau_id"), "n_shards").alias("shard"),
        )
        .agg(
            bool_or(col("dau_id") == col("lead_herd")).alias("is_lead"),
            sort_array(collect_list(struct("dau_id", *value_columns))).alias("herds"),
        )
    )
    return checkpointed(join_splittable(packed, studies, ["study_id"]))


def _structs_to_numpy(structs: pa.StructArray) -> dict[str, np.ndarray]:
    fields = zip(structs.type, structs.flatten())
    return {
        f.name: values.to_numpy(zero_copy_only=False)
        for f, values in fields
        if not pa.types.is_nested(f.type)
    }


class Shard:
    """Executor-side view of a ``pack_shards`` row: the fit's ``settings``, and its ``herds`` as NumPy columns."""

    def __init__(self, row: pa.RecordBatch):
        self.settings = {
            name: row[name][0].as_py()
            for name in row.schema.names
            if name not in _ARRAY_COLUMNS
        }
        self._row = row
        self._herds = row["herds"].flatten()
        self.herds = _structs_to_numpy(self._herds)

    def __len__(self) -> int:
        return len(self._herds)

    def months(self, name: str) -> np.ndarray:
        """Return one field of the study-level ``months`` array."""
        return self._row["months"].flatten().field(name).to_numpy(zero_copy_only=False)

    def rows(self, name: str) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The structs in one of the herds' arrays: the position of each one's herd, and their columns."""
        lists = self._herds.field(name)
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return np.repeat(np.arange(len(self)), lengths), _structs_to_numpy(
            lists.flatten()
        )


def _to_struct_list(
    columns: Mapping[str, np.ndarray] | list[dict], list_type: pa.ListType
) -> pa.ListArray:
    """Convert rows or NumPy-broadcastable columns to one list of structs. In columns, NaN and NO_INDEX become null.

    An array-typed column stores its elements along an extra trailing axis.
    """
    if isinstance(columns, list):
        return pa.array([columns], list_type)
    fields = list(list_type.value_type)
    shape = np.broadcast_shapes(
        *(np.shape(columns[f.name]) for f in fields if not pa.types.is_list(f.type))
    )

    def to_arrow_array(field: pa.Field) -> pa.Array:
        if pa.types.is_list(field.type):
            elements = columns[field.name]
            offsets = np.arange(
                0, elements.size + 1, elements.shape[-1], dtype=np.int32
            )
            return pa.ListArray.from_arrays(
                offsets, pa.array(elements.ravel(), from_pandas=True), field.type
            )
        values = np.broadcast_to(columns[field.name], shape).ravel()
        null_mask = values == NO_INDEX if values.dtype.kind == "i" else None
        return pa.array(values, field.type, mask=null_mask, from_pandas=True)

    structs = pa.StructArray.from_arrays(
        list(map(to_arrow_array, fields)), fields=fields
    )
    return pa.ListArray.from_arrays([0, len(structs)], structs, list_type)


def _load_previous_pass(
    row: pa.RecordBatch, n_searches: int
) -> tuple[Iterable, Iterable]:
    """Return each search's state and cross-shard sums from the previous pass. Both are None on the first pass."""
    if "states" not in row.schema.names:
        return repeat(None), repeat(None)

    def from_arrow(value: pa.Scalar):
        return (
            np.array(value.values)
            if isinstance(value, pa.ListScalar)
            else value.as_py()
        )

    states = [
        {name: from_arrow(value) for name, value in state.items()}
        for state in row["states"].flatten()
    ]
    return states, np.split(np.array(row["sums"].flatten()), n_searches)


@dataclass(frozen=True)
class _FitTasks:
    """Executor-side ``mapInArrow`` functions used by ``fit``."""

    build_model: Callable[[Shard], Model]
    keys: Sequence[str]
    tables: Sequence[str]
    schema: pa.Schema
    max_passes: int

    def _each(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Model, list[Search], dict]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                shard = Shard(row)
                model, settings = self.build_model(shard), shard.settings
                options = {name: settings.get(name) for name in SEARCH_OPTIONS}
                sd_sets = (
                    [options["held_sds"]] if model.sd_sets is None else model.sd_sets
                )
                yield row, model, [
                    Search(model, **options | {"held_sds": sds}) for sds in sd_sets
                ], settings

    def _output(self, row: pa.RecordBatch, **values) -> pa.RecordBatch:
        def build_column(field: pa.Field) -> pa.Array:
            if field.name in row.schema.names and field.name not in values:
                return row[field.name]
            value = values.get(field.name)
            return (
                value if isinstance(value, pa.Array) else pa.array([value], field.type)
            )

        return pa.RecordBatch.from_arrays(
            list(map(build_column, self.schema)), names=self.schema.names
        )

    def _results(self, model: Model, searches: list[Search]) -> dict:
        names = self.tables if all(search.has_covariance for search in searches) else ()
        return {
            name: _to_struct_list(
                getattr(model, name)(*searches), self.schema.field(name).type
            )
            for name in names
        } | {
            "converged": all(search.converged for search in searches),
            "passes": max(search.passes for search in searches),
            "point": searches[0].point,
        }

    def _finished(
        self, group: list[tuple], is_last: bool
    ) -> Generator[pa.RecordBatch, None, list[tuple]]:
        """Optimize a batch of (row, model, searches) tuples. Yield results for finished fits and return the rest."""
        if fits := [
            (model, search) for _, model, searches in group for search in searches
        ]:
            (fits[0][0].search_together if is_last else fits[0][0].search_most)(
                fits, self.max_passes
            )
        running = []
        for row, model, searches in group:
            if all(search.finished for search in searches):
                yield self._output(row, **self._results(model, searches))
            else:
                running.append((row, model, searches))
        return running

    def whole_fits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, group_bytes = [], 0
        for row, model, searches, _ in self._each(batches):
            group.append((row, model, searches))
            group_bytes += model.footprint() * len(searches)
            while group_bytes >= GROUP_BYTES:
                group = yield from self._finished(group, is_last=False)
                group_bytes = sum(
                    fit_model.footprint() * len(fit_searches)
                    for _, fit_model, fit_searches in group
                )
        yield from self._finished(group, is_last=True)

    def _advance(
        self, model: Model, search: Search, state: dict | None, totals: np.ndarray
    ) -> tuple[dict, ShardSums]:
        """Accept or reject the previous trial point, then evaluate the next one unless the search has finished."""
        if state:
            for name, value in state.items():
                setattr(search, name, value)
            # Re-evaluating the previous trial point is cheaper than persisting its elimination results.
            local_sums = search.measure(model)
            parts = np.split(totals, np.cumsum([np.size(part) for part in local_sums]))
            global_sums = ShardSums(
                *(
                    total.reshape(np.shape(part))
                    for total, part in zip(parts, local_sums)
                )
            )
            search.decide(model, global_sums, self.max_passes)
            if search.finished:
                return state, local_sums
        fields = self.schema.field("states").type.value_type
        return {
            field.name: getattr(search, field.name) for field in fields
        }, search.measure(model)

    def one_pass(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run one pass and yield a row per shard.

        One row of each running fit holds the task's partial sums: the lead shard's row, if it is in this partition.
        """
        running_rows = defaultdict(list)
        totals = defaultdict(float)
        for row, model, searches, settings in self._each(batches):
            states, sums = zip(
                *map(
                    partial(self._advance, model),
                    searches,
                    *_load_previous_pass(row, len(searches)),
                )
            )
            if all(search.finished for search in searches):
                yield self._output(
                    row, states=None, sums=None, **self._results(model, searches)
                )
            else:
                key = repr([settings[name] for name in self.keys])
                totals[key] += np.concatenate(list(map(np.ravel, chain(*sums))))
                running_rows[key].append(self._output(row, states=states, sums=None))
        for key, rows in running_rows.items():
            *other_rows, totals_row = sorted(
                rows, key=lambda row: row["is_lead"][0].as_py()
            )
            yield from (*other_rows, self._output(totals_row, sums=totals[key]))


def _distribute_shards(
    shards: DataFrame,
    n_shards: int,
    n_searches: int,
    repeated: Callable,
    n_distinct: int,
) -> DataFrame:
    # Round up to full task waves, since a partial last wave would leave cores idle.
    n_cores = shards.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_shards * n_searches / SEARCHES_PER_TASK / n_cores)
    n_tasks = max(
        min(max(get_task_count(shards.sparkSession), n_waves * n_cores), n_shards), 1
    )
    if n_distinct >= n_tasks * BALANCED_SHARDS:
        return repeated(shards.repartition(n_tasks))
    return repeated(shards).repartition(n_tasks)


def added_up(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Sum the array column ``name`` element-wise for each key. Shorter arrays are treated as zero-padded."""
    starts = sequence(lit(1), size(name), lit(PIECE_LENGTH))
    chunks = transform(starts, lambda start: F.slice(name, start, PIECE_LENGTH))

    def add_chunk(acc: Column, chunk: Column) -> Column:
        return zip_with(
            acc, chunk, lambda left, right: zeroifnull(left) + zeroifnull(right)
        )

    collected = collect_list("piece")
    chunk_sum = aggregate(
        F.slice(collected, 2, size(collected)), collected[0], add_chunk
    ).alias("piece")
    sums_df = (
        rows.select(*keys, posexplode(chunks).alias("at", "piece"))
        .groupBy(*keys, "at")
        .agg(chunk_sum)
    )
    return sums_df.groupBy(*keys).agg(
        flatten(sort_array(collect_list(struct("at", "piece"))).piece).alias(name)
    )


def _run_synchronized_passes(
    shards: DataFrame, keys: Sequence[str], run_pass: Callable
) -> Iterator[DataFrame]:
    """Advance all multi-shard fits one pass at a time, and yield their rows as they finish.

    Each pass is persisted to shared storage until the next one is written, so a lost executor costs at most one pass.
    Checkpointing is unsuitable: it preserves the plan's size estimate, which these joins would square on every pass.
    """
    pending_df = shards
    is_running = col("converged").isNull()
    value_count = 3 * size(flatten("states.point")) + when(
        col("is_lead"), size("sums")
    ).otherwise(0)
    with ExitStack() as pass_cleanup:
        while True:
            with pass_cleanup.pop_all():
                pass_df = pass_cleanup.enter_context(
                    temporary_table(shards.sparkSession, run_pass(pending_df))
                )
            n_finished, n_values = pass_df.agg(
                count("converged"), F.sum(when(is_running, value_count))
            ).first()
            if n_finished:
                yield scratch_table(pass_df.filter(~is_running).drop("states", "sums"))
            if n_values is None:
                return
            running_df = pass_df.filter(is_running)
            states, totals = running_df.select(*keys, "shard", "states"), added_up(
                running_df, keys, "sums"
            )
            if n_values <= MAX_BROADCAST_NUMBERS:
                states, totals = broadcast(states), broadcast(totals)
            pending_df = join_splittable(
                shards.join(states, [*keys, "shard"]), totals, keys
            )


def fit(
    shards: DataFrame,
    keys: Sequence[str],
    build_model: Callable[[Shard], Model],
    tables: Mapping[str, str],
    n_searches: int = 1,
    repeated: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Fit a model to each group of shards with the same ``keys`` and return one row per shard.

    Each row has a ``converged`` flag and, for each name and schema in ``tables``, an array of structs produced
    by the model method of that name. Columns listed in ``SEARCH_OPTIONS`` are passed to the search.
    ``n_searches`` is the number of searches per model; higher values assign fewer shards to each task.
    ``repeated`` optionally replicates each shard, e.g. once per variant. It is applied after the shuffle
    when there are enough distinct shards.
    """
    ship_package(shards.sparkSession)
    table_ddls = (f"{name} array<struct<{schema}>>" for name, schema in tables.items())
    result_schema = StructType.fromDDL(", ".join([STATUS_SCHEMA, *table_ddls]))
    is_split = col("n_shards") > 1
    n_distinct = shards.filter(~is_split).count() if repeated else 0
    unsplit_df = shards.filter(~is_split)
    repeated = repeated or (lambda rows: rows)
    shards = repeated(shards)
    id_schema = shards.select(*keys, "shard", "is_lead").schema

    def run(
        rows: DataFrame, task_fn: Callable, *extra_fields: StructField
    ) -> DataFrame:
        schema = StructType([*id_schema, *result_schema, *extra_fields]).toNullable()
        tasks = _FitTasks(
            build_model,
            id_schema.names[: len(keys)],
            list(tables),
            to_arrow_schema(schema),
            MAX_PASSES,
        )
        return rows.mapInArrow(lambda batches: task_fn(tasks, batches), schema)

    n_unsplit, n_split = shards.agg(count_if(~is_split), count_if(is_split)).first()
    unsplit_fits = run(
        _distribute_shards(unsplit_df, n_unsplit, n_searches, repeated, n_distinct),
        _FitTasks.whole_fits,
    )
    if not n_split:
        return unsplit_fits
    progress_schema = StructType.fromDDL(
        f"states array<struct<{STATE_SCHEMA}>>, sums array<double>"
    )
    n_cores = min(shards.sparkSession.sparkContext.defaultParallelism, n_split)
    n_waves = math.ceil(n_split * n_searches / SHARDS_PER_PASS_TASK / n_cores)
    split_df = checkpointed(
        shards.filter(is_split).repartition(min(n_waves * n_cores, n_split))
    )
    return reduce(
        DataFrame.union,
        _run_synchronized_passes(
            split_df, keys, lambda rows: run(rows, _FitTasks.one_pass, *progress_schema)
        ),
        unsplit_fits,
    )


def extract_table(
    fits: DataFrame, keys: Sequence[str | Column], name: str
) -> DataFrame:
    """Explode a result table of ``fit`` into rows. Rows with ``n_years`` expand to one per year, starting at ``yr``."""
    rows = fits.select(*keys, inline(name))
    if "n_years" not in fits.schema[name].dataType.elementType.names:
        return rows
    return rows.withColumn(
        "yr", explode(sequence("yr", col("yr") + (col("n_years") - 1)))
    ).drop("n_years")


def extract_converged_table(
    fits: DataFrame, keys: Sequence[str | Column], name: str
) -> DataFrame:
    """Like ``extract_table``, but fail if a fit did not converge. Intended for jobs without a convergence report."""
    return extract_table(fits.withColumn(name, require_converged(name)), keys, name)


def require_converged(name: str) -> Column:
    """Return a result column of ``fit`` that raises on evaluation if the fit did not converge."""
    message = concat(
        lit("A fit did not converge for study "), col("study_id").cast("string")
    )
    return when(col("converged"), col(name)).otherwise(raise_error(message))


def convergence(
    fits: DataFrame, keys: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Return one row per fit with its convergence status and pass count."""
    return fits.filter("is_lead").select(*keys, "converged", "passes", *extra_columns)
