"""Slowly changing dimensions from a change feed.

Type 1 keeps the latest attributes per key. Type 2 keeps one row per version
with half-open validity ``[valid_from, valid_to)``; ``valid_to`` is NULL for
the open version. Feeds may arrive out of order and with resends; rows with a
NULL effective time are ignored, and among rows sharing key and time the
greatest tuple of (op, tracked values) wins, NULL lowest. A key is one column
name or a list of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.model import quote
from strata.operators.sequence import BUCKET, KEY, partition_for_sequence, with_neighbors

DELETE_OP = "D"
Key = str | list[str]


def _names(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _one_per_instant(changes: DataFrame, key: Key, time_col: str, fields: list[str], bucket: Column | None = None) -> DataFrame:
    """One row per (key, time): the greatest ``fields`` tuple, NULL lowest.

    The rows are partitioned by (key, hour) first, so this grouping and the
    windows that follow share one shuffle.
    """
    rows = partition_for_sequence(changes.where(F.col(time_col).isNotNull()), _names(key), time_col, bucket)
    return (
        rows.groupBy(KEY, BUCKET, *_names(key), time_col)
        .agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_s"))
        .select(KEY, BUCKET, *_names(key), time_col, *[F.col(f"_s.{c}").alias(c) for c in fields])
    )


def _same(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    return cond


def scd2_versions(
    changes: DataFrame,
    key: Key,
    time_col: str,
    tracked: list[str],
    op_col: str | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Type 2 versions of ``tracked`` per ``key`` from a change feed.

    A row with ``op = 'D'`` closes the open version and opens none; any other
    row opens a version unless one is open with equal tracked values (NULL
    equals NULL). A version ends when the next version opens or a delete
    closes it. Returns ``key, *tracked, valid_from, valid_to, is_current``.
    """
    fields = ([op_col] if op_col else []) + tracked
    rows = _one_per_instant(changes, key, time_col, fields, bucket)
    seq = with_neighbors(rows, time_col, fields, next_=False)
    is_delete = (F.col(op_col) == DELETE_OP) if op_col else F.lit(False)
    prev_closed = F.col(f"prev_{time_col}").isNull()
    if op_col:
        prev_closed = prev_closed | (F.col(f"prev_{op_col}") == DELETE_OP)
    opens = ~is_delete & (prev_closed | ~_same(tracked))
    edges = seq.where(opens | is_delete).select(KEY, BUCKET, *_names(key), time_col, *tracked, opens.alias("_opens"))
    ends = with_neighbors(edges, time_col, [], prev=False)
    return ends.where("_opens").select(
        *_names(key),
        *tracked,
        F.col(time_col).alias("valid_from"),
        F.col(f"next_{time_col}").alias("valid_to"),
        F.col(f"next_{time_col}").isNull().alias("is_current"),
    )


def scd2_merge(
    dimension: DataFrame,
    changes: DataFrame,
    key: Key,
    time_col: str,
    tracked: list[str],
    op_col: str | None = None,
) -> DataFrame:
    """Apply a slice of the feed to a stored type 2 dimension.

    Stored versions that reach into a key's slice re-enter the computation as
    feed rows: one that opens each version and, if it has ended, one that
    closes it. Versions that ended before the slice and keys without changes
    pass through untouched. Loads split by time thus equal one load, and a
    slice that is loaded again changes nothing. A late row between two slices
    takes effect, though rows that changed nothing at their time are not kept.
    """
    slices, reaches = _slices(changes, key, time_col)
    recomputed = scd2_recompute(dimension.join(slices, reaches, "left_semi"), changes, key, time_col, tracked, op_col)
    return dimension.join(slices, reaches, "left_anti").unionByName(recomputed.select(dimension.columns))


def _slices(changes: DataFrame, key: Key, time_col: str) -> tuple[DataFrame, Column]:
    """Each key's first change, and whether a stored version reaches into its slice."""
    keys = _names(key)
    slices = changes.where(F.col(time_col).isNotNull()).groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min(time_col).alias("_first"))
    reaches = F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("_first"))
    for k in keys:
        reaches = reaches & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return slices, reaches


def scd2_reopened(dimension: DataFrame, changes: DataFrame, key: Key, time_col: str) -> DataFrame:
    """The stored versions that a slice of the feed may change."""
    slices, reaches = _slices(changes, key, time_col)
    return dimension.join(slices, reaches, "left_semi")


def scd2_recompute(
    reopened: DataFrame,
    changes: DataFrame,
    key: Key,
    time_col: str,
    tracked: list[str],
    op_col: str | None = None,
) -> DataFrame:
    """The versions that replace ``reopened`` once ``changes`` have taken effect."""
    keys = _names(key)
    fields = [*keys, time_col, *([op_col] if op_col else []), *tracked]
    op = lambda value: [F.lit(value).alias(op_col)] if op_col else []
    feed = changes.select(fields).unionByName(reopened.select(*keys, F.col("valid_from").alias(time_col), *op("I"), *tracked))
    if op_col:
        # Where the next version opens at once, its opening row outranks this delete.
        ended = reopened.where(F.col("valid_to").isNotNull())
        none = [F.lit(None).cast(reopened.schema[c].dataType).alias(c) for c in tracked]
        feed = feed.unionByName(ended.select(*keys, F.col("valid_to").alias(time_col), *op(DELETE_OP), *none))
    return scd2_versions(feed, keys, time_col, tracked, op_col)


def scd2_extract_changes(current: DataFrame, extract: DataFrame, key: Key, tracked: list[str], at: Column, place: str) -> DataFrame:
    """What a full extract taken at ``at`` changes in the open versions ``current``.

    An extract has neither change times nor delete marks: a key that is new or
    has other values opens a version at ``at``, and a key that is missing ends
    its own. Where the extract repeats a key, its greatest values count. Returns
    the versions that go, with the column ``place`` as stored, and those that
    come, with NULL there; a version that would end where it began leaves no
    trace.
    """
    keys = _names(key)
    seen = extract.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(F.struct(*tracked)).alias("_new"))
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_{k}"))
    both = current.join(seen, same_key, "full_outer")
    stored, listed = F.col("valid_from").isNotNull(), F.col("_new").isNotNull()
    kept = stored & listed
    for c in tracked:
        kept = kept & F.col(c).eqNullSafe(F.col(f"_new.{c}"))

    def version(when: Column, attributes: list[Column], start: Column, end: Column, where: Column) -> Column:
        fields = [*attributes, start.alias("valid_from"), end.alias("valid_to"), end.isNull().alias("is_current"), where.alias(place)]
        return F.when(when, F.struct(*fields))

    old, new = [F.col(c) for c in [*keys, *tracked]], [*[F.col(f"_{k}").alias(k) for k in keys], *[F.col(f"_new.{c}").alias(c) for c in tracked]]
    nowhere, never = F.lit(None).cast("string"), F.lit(None).cast("timestamp")
    changes = F.array_compact(F.array(
        version(stored, old, F.col("valid_from"), never, F.col(place)),
        version(stored & (F.col("valid_from") < at), old, F.col("valid_from"), at, nowhere),
        version(listed, new, at, never, nowhere),
    ))
    return both.where(~kept).select(F.inline(changes))


def scd1_state(changes: DataFrame, key: Key, time_col: str, tie_fields: list[str], updated_col: str = "updated_at") -> DataFrame:
    """Latest row per key (deletes included), ties broken by the greatest ``tie_fields``.

    The result is the mergeable state of a type 1 table: merging two states
    (union, then this function again on the union) gives the state of the
    whole feed, whatever the order or batching of the rows.
    """
    latest = (
        changes.where(F.col(time_col).isNotNull())
        .groupBy(*_names(key))
        .agg(F.max(F.struct(F.col(time_col), *[F.col(c) for c in tie_fields])).alias("_s"))
    )
    return latest.select(*_names(key), *[F.col(f"_s.{c}").alias(c) for c in tie_fields], F.col(f"_s.{time_col}").alias(updated_col))


def merge_scd1_state(state: DataFrame, batch: DataFrame, key: Key, tie_fields: list[str], updated_col: str = "updated_at") -> DataFrame:
    """Upsert a batch's state into a stored state: a row replaces the stored one only if later."""
    cols = [*_names(key), *tie_fields, updated_col]
    return scd1_state(state.select(cols).unionByName(batch.select(cols)), key, updated_col, tie_fields, updated_col).select(cols)


def scd1_current(state: DataFrame, op_col: str | None = "op") -> DataFrame:
    """Visible rows of a type 1 state: keys whose latest row is not a delete."""
    if op_col is None:
        return state
    return state.where(F.col(op_col) != DELETE_OP).drop(op_col)


def as_of(versions: DataFrame, at: Column) -> DataFrame:
    """Versions valid at instant ``at``: ``valid_from <= at < valid_to`` (open versions included)."""
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))


def attach_versions(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: Key,
    fact_time: str,
    version_key: Key,
    attributes: list[str],
) -> DataFrame:
    """Point-in-time join: each fact gets the attributes of its key's version
    valid at the fact's time (``valid_from <= t < valid_to``); NULL when none.

    Facts and version starts are merged into one time-ordered stream per key,
    and each fact takes the latest version start at or before it (carried
    forward), so no fact is ever paired with more than one version. The stream
    is partitioned by (key, hour); the last version of each hour is chained
    to later hours per key, so a hot key spreads over many tasks.
    """
    vtype = versions.schema["valid_from"].dataType
    facts_in = facts.where(F.col(fact_key).isNotNull() & F.col(fact_time).isNotNull())
    unmatched = facts.where(F.col(fact_key).isNull() | F.col(fact_time).isNull())
    fact_struct = F.struct(*[F.col(quote(c)) for c in facts.columns])
    version_struct = F.struct("valid_from", "valid_to", *attributes)
    stream = facts_in.select(
        F.col(fact_key).alias("_k"), F.col(fact_time).cast(vtype).alias("_t"), F.lit(1).alias("_kind"),
        fact_struct.alias("_fact"), F.lit(None).cast(versions.select(version_struct).schema[0].dataType).alias("_v"),
    ).unionByName(
        versions.select(
            F.col(version_key).alias("_k"), F.col("valid_from").alias("_t"), F.lit(0).alias("_kind"),
            F.lit(None).cast(facts_in.select(fact_struct).schema[0].dataType).alias("_fact"), version_struct.alias("_v"),
        )
    )
    seq = partition_for_sequence(stream, ["_k"], "_t")
    upto = Window.partitionBy(KEY, BUCKET).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seq = seq.withColumn("_in", F.last("_v", ignorenulls=True).over(upto))
    last_of_day = seq.groupBy(KEY, BUCKET).agg(F.max_by("_v", F.when(F.col("_kind") == 0, F.col("_t"))).alias("_day_last"))
    before = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_day.select(KEY, BUCKET, F.last("_day_last", ignorenulls=True).over(before).alias("_carried"))
    hits = seq.where(F.col("_kind") == 1).join(carried, [KEY, BUCKET], "inner")
    v = F.coalesce(F.col("_in"), F.col("_carried"))
    covers = v.isNotNull() & (v["valid_to"].isNull() | (F.col("_t") < v["valid_to"]))
    matched = hits.select(
        "_fact.*", *[F.when(covers, v[a]).alias(a) for a in attributes]
    )
    dtypes = {f.name: f.dataType for f in versions.schema.fields}
    return matched.unionByName(unmatched.select(*facts.columns, *[F.lit(None).cast(dtypes[a]).alias(a) for a in attributes]))
