"""Upsert logic for merging incoming observations into the stored ones by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.arrays import OBSERVATION_ARRAYS
from tidegauge.schemas import OBSERVATION_KEY
from tidegauge.session import materialize
from tidegauge.skew.groups import reduce_by_group
from tidegauge.skew.joins import (
    KeySet,
    broadcast_limit,
    hash_salt,
    repartition_before_fanout,
)

# An observation's version. Fields are in order of precedence, so the greatest struct is the latest version.
_VERSION_EXPR = "struct(load_timestamp, written_by_run, written_by_row)"
_WAS_MERGED = "(written_by_run IS NOT NULL OR written_by_row IS NOT NULL)"


def split_valid_and_rejected(
    fetched: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split fetched rows into valid and rejected rows. Rejected rows are deduplicated and given a `reason`.

    A valid row has a date and a series that is in the catalog. Only the distinct series are looked up, so the
    rows of a frequently fetched series are never shuffled into one partition.
    """
    # Rows without a date get a null key, which never matches the catalog.
    series_col = F.expr("if(observation_date IS NULL, NULL, series_id)").alias("series")
    key = F.struct(series_col)
    distinct_keys = (
        fetched.select(series_col).distinct().select(F.struct("series").alias("key"))
    )
    rejected_keys = KeySet(
        materialize(
            distinct_keys.join(catalog, F.expr("key.series = series_id"), "anti")
        )
    )
    reason = F.expr("if(observation_date IS NULL, 'null_date', 'unknown_series')")
    return rejected_keys.others(fetched, key), rejected_keys.matching(
        fetched, key
    ).distinct().withColumn("reason", reason)


def build_fetch_writes(fetched: DataFrame) -> DataFrame:
    """Map fetched rows to the observations schema."""
    return fetched.selectExpr(
        *OBSERVATION_KEY,
        "value",
        "fetched_at AS load_timestamp",
        "cast(NULL AS string) AS written_by_run",
        "row_id AS written_by_row",
    )


def build_run_writes(deliveries: DataFrame) -> DataFrame:
    """Map deliveries to packed writes: one row per run and series, with `dates` and `values` arrays."""
    return deliveries.selectExpr(
        "series_id",
        "dates",
        "values",
        "started_at AS load_timestamp",
        "run_id AS written_by_run",
        "cast(NULL AS bigint) AS written_by_row",
    )


def prune_stored_rows(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Prune stored rows to the delivered series, each from its earliest delivered date. Extra rows may remain.

    This stops a single backfill from pulling the history of every other series into the merge. If there are too
    many series to broadcast, all rows are kept, because filtering would need the shuffle it is meant to avoid.
    """
    series_hash = F.xxhash64("series_id")
    first_date = F.min(F.array_min("figures.observation_date")).alias("first_date")
    lower_bounds = materialize(
        deliveries.groupBy(series_hash.alias("series_hash")).agg(first_date)
    )
    if lower_bounds.count() > broadcast_limit(stored.sparkSession):
        return stored
    join_condition = (series_hash == F.col("series_hash")) & (
        F.col("observation_date") >= F.col("first_date")
    )
    return stored.join(F.broadcast(lower_bounds), join_condition, "semi")


def filter_newer_writes(writes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest write per series and date, even a null, unless an earlier merge applied or superseded it.

    Writing only these rows makes the result independent of merge order. Bulk-loaded rows that were never merged are
    always overwritten. `stored` comes from `Store.versions_around` and is compared with the writes in one shuffle.
    """
    version_cols = ["load_timestamp", "written_by_run", "written_by_row", "write_order"]
    # Inserts are not counted for fetches, so a never-merged row matters only if it may have replaced another.
    stored_versions = stored.filter(f"is_delta OR {_WAS_MERGED}").select(
        *OBSERVATION_KEY, *version_cols
    )
    return reduce_by_group(
        writes.unionByName(stored_versions, allowMissingColumns=True),
        "series_id",
        _resolve_latest_writes,
    )


def filter_newer_packed_writes(writes: DataFrame, stored: DataFrame) -> DataFrame:
    """Like `filter_newer_writes`, for packed run writes. Arrays are exploded only in the task that resolves them.

    For a key that is not yet stored, `inserted_by_run` is the run that started first. Ties on start time are
    broken by run id.
    """
    by_version = stored.groupBy(
        "series_id",
        F.expr(f"if({_WAS_MERGED}, {_VERSION_EXPR}, NULL) AS version"),
        "write_order",
    )
    stored_versions = materialize(
        by_version.agg(F.sort_array(F.collect_set("observation_date")).alias("dates"))
    )
    incoming = writes.selectExpr(
        "series_id", f"{_VERSION_EXPR} AS version", "dates", "values"
    )
    versions = incoming.unionByName(stored_versions, allowMissingColumns=True)
    return reduce_by_group(
        versions,
        "series_id",
        _resolve_latest_by_rank,
        "array_size(dates)",
        if_oversized=_resolve_latest_two_phase,
    )


def unpack_writes(writes: DataFrame) -> DataFrame:
    """Explode packed writes to one row per observation."""
    inline_expr = "inline(arrays_zip(dates, values)) AS (observation_date, value)"
    return writes.selectExpr("*", inline_expr).drop("dates", "values")


def with_insert_counts(stats: DataFrame, writes: DataFrame) -> DataFrame:
    """Add `rows_inserted` per run and series, counted from the packed writes that are newer than the stored rows."""
    inserts = writes.selectExpr(
        "inserted_by_run AS run_id", "series_id", "array_size(dates) AS figures"
    ).dropna()
    counts = inserts.groupBy("run_id", "series_id").agg(
        F.sum("figures").alias("rows_inserted")
    )
    return stats.join(counts, ["run_id", "series_id"], "left").fillna(
        0, ["rows_inserted"]
    )


def _resolve_latest_by_rank(packed: DataFrame) -> DataFrame:
    return _select_latest_versions(packed, "series_id").selectExpr(
        "series_id",
        "dates",
        "values",
        "last_version.*",
        "inserter_version.written_by_run AS inserted_by_run",
    )


def _resolve_latest_two_phase(packed: DataFrame) -> DataFrame:
    """Resolve series too large for one task, first reducing each salt bucket to each date's first and last versions."""
    salted = packed.filter("write_order IS NULL").withColumn(
        "heat", hash_salt(["version"])
    )
    candidates = _select_latest_versions(
        repartition_before_fanout(salted, "series_id", "heat"), "series_id", "heat"
    ).selectExpr(
        "series_id",
        "dates",
        "values",
        "explode(array(last_version, inserter_version)) AS version",
    )
    stored_versions = packed.filter("write_order IS NOT NULL").withColumn(
        "values", F.array()
    )
    unpacked = unpack_writes(
        candidates.unionByName(stored_versions, allowMissingColumns=True)
    ).select("*", "version.*")
    singleton_arrays = {
        "dates": F.array("observation_date"),
        "values": F.array("value"),
    }
    return (
        _resolve_latest_writes(unpacked)
        .withColumns(singleton_arrays)
        .drop("observation_date", "value")
    )


def _select_latest_versions(packed: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's latest observations, packed, with their `last_version` and any `inserter_version`.

    Versions are compared by rank because numbers, unlike strings, can be aggregated without a sort. Each incoming
    version carries one null-date sentinel, whose `label` is used afterwards to map the rank back to the version.
    """
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    ranked = packed.selectExpr(
        *group_cols,
        "version",
        "write_order",
        f"dense_rank() OVER ({partition_clause} ORDER BY version) AS rank",
        "if(write_order IS NULL, concat(dates, array(date(NULL))), dates) AS dates",
        "coalesce(values, array()) AS values",
    )
    incoming_rank = "if(write_order IS NULL, rank, NULL)"
    latest = (
        unpack_writes(ranked)
        .groupBy(
            *group_cols,
            "observation_date",
            F.expr("if(observation_date IS NULL, version, NULL) AS label"),
        )
        .agg(
            F.expr(f"max({incoming_rank}) AS last"),
            F.expr(f"min({incoming_rank}) AS first"),
            F.expr(f"max_by(value, {incoming_rank}) AS value"),
            F.expr("max_by(rank, write_order) AS old"),
        )
        .filter("last > zeroifnull(old)")
        .groupBy(
            *group_cols,
            "last",
            F.expr("if(old IS NULL, first, NULL) AS inserter"),
            "label",
        )
        .agg(F.collect_list(F.struct("observation_date", "value")).alias("figures"))
    )
    version_exprs = [
        f"max(label) OVER ({partition_clause}, {rank}) AS {rank}_version"
        for rank in ("last", "inserter")
    ]
    return latest.selectExpr(
        *group_cols, "label", *OBSERVATION_ARRAYS, *version_exprs
    ).filter("label IS NULL")


def _resolve_latest_writes(versions: DataFrame) -> DataFrame:
    """Keep each key's latest incoming version if it is newer than the stored one. Stored rows have a `write_order`."""
    latest_version = (
        "struct(last.load_timestamp, last.written_by_run, last.written_by_row)"
    )
    incoming_template = (
        "if(write_order IS NULL, struct(load_timestamp, written_by_run{}), NULL)"
    )
    return (
        versions.groupBy(*OBSERVATION_KEY)
        .agg(
            F.max(F.expr(incoming_template.format(", written_by_row, value"))).alias(
                "last"
            ),
            F.min(F.expr(incoming_template.format(""))).alias("first"),
            F.expr(
                f"max_by(if({_WAS_MERGED}, {_VERSION_EXPR}, NULL), write_order) AS old"
            ),
            F.expr("count(write_order) > 0 AS is_stored"),
        )
        .filter(f"last IS NOT NULL AND (old IS NULL OR old < {latest_version})")
        .selectExpr(
            *OBSERVATION_KEY,
            "last.*",
            "if(is_stored, NULL, first.written_by_run) AS inserted_by_run",
        )
    )
