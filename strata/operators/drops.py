"""Parsing raw JSON drop lines into payment records.

A drop line is meant to hold one JSON object; it may also hold a one-line JSON
array of objects (one record per element), or be blank, cut off or not JSON.
Parsing uses Spark's VARIANT functions (``try_parse_json`` and friends), so
it runs inside the JVM without a Python UDF and never fails a job on a bad
line: bad lines simply give no record. A line must hold exactly one JSON value,
so text after it makes the line bad. An object that repeats a key is bad too,
because JSON leaves open which of the values counts.

Record fields follow the declared schema. Keys match case-sensitively, extra
keys are ignored, a missing key or JSON null gives NULL. An id must be a JSON
integer. A record time must be ISO-8601 text (see
:func:`strata.functions.time.parse_iso_instant`); numbers give NULL. An amount
may be a number or numeric text and is read exactly to cents. Booleans are
neither ids nor amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.time import parse_iso_instant

# Keys of a payment record in the declared drop schema, in schema order.
DECLARED_PAYMENT_KEYS = ["id", "utc_created_dttm", "account_id", "store_code", "status", "amount", "currency", "note"]
RECORD_COLUMNS = ["id", "utc_created_dttm", "account_id", "store_code", "status", "amount", "currency", "note"]

_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_v`` (the parsed line) and ``line_kind``: blank, not_json, object or array.

    An array counts as an array of objects only when every element is an
    object; otherwise the line is ``not_json``, like a JSON scalar, though the
    objects in it are records all the same.
    """
    # The parser stops after the first value. Within an array that ends in the
    # line's own hash, anything after that value shows.
    mark = F.xxhash64(line_col)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(line_col), F.lit(","), mark.cast("string"), F.lit("]")))
    v = F.when(F.try_variant_get(pair, "$[1]", "bigint") == mark, F.try_variant_get(pair, "$[0]", "variant"))
    # A line that parses is an object or an array exactly when its first
    # non-blank character is a brace or a bracket; only array elements need a
    # look inside.
    first = F.regexp_extract(F.col(line_col), r"^\s*(\S)", 1)
    as_array = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    all_objects = F.forall(as_array, lambda x: F.schema_of_variant(x).startswith("OBJECT"))
    kind = (
        F.when(F.col(line_col).rlike(r"^\s*$"), F.lit("blank"))
        .when(F.col("_v").isNull(), F.lit("not_json"))
        .when(first == "{", F.lit("object"))
        .when((first == "[") & all_objects, F.lit("array"))
        .otherwise(F.lit("not_json"))
    )
    return lines.withColumn("_v", v).withColumn("line_kind", kind)


def explode_records(classified: DataFrame, outer: bool = False) -> DataFrame:
    """One row per record, with ``element`` (0-based position in an array line,
    NULL for an object line) and the record ``_rec``.

    Every object in an array is a record, whatever else the array holds. With
    ``outer``, a line without records gives one row whose ``_rec`` is NULL.
    """
    as_array = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    own = F.array(F.struct(F.lit(None).cast("int").alias("element"), F.col("_v").alias("_rec")))
    listed = F.transform(as_array, lambda x, i: F.struct(i.alias("element"), x.alias("_rec")))
    objects = F.filter(listed, lambda x: F.schema_of_variant(x["_rec"]).startswith("OBJECT"))
    # Lines without a record leave after they are exploded: a filter on what was
    # parsed would move below the parser and parse every line once more.
    records = F.when(F.col("line_kind") == "object", own).otherwise(objects)
    exploded = classified.select(*classified.columns, F.inline_outer(records))
    return exploded if outer else exploded.where(F.col("_rec").isNotNull())


def record_fields(rec: Column) -> dict[str, Column]:
    """Typed fields of a record variant, by the declared schema."""
    id_v = F.variant_get(rec, "$.id", "variant")
    created_v = F.variant_get(rec, "$.utc_created_dttm", "variant")
    created_text = F.when(F.schema_of_variant(created_v) == "STRING", F.variant_get(created_v, "$", "string"))
    number = lambda name, kind: F.when(F.schema_of_variant(F.variant_get(rec, f"$.{name}", "variant")) != "BOOLEAN", F.try_variant_get(rec, f"$.{name}", kind))
    return {
        "id": F.when(F.schema_of_variant(id_v).rlike(_INTEGRAL), F.try_variant_get(id_v, "$", "bigint")),
        "utc_created_dttm": parse_iso_instant(created_text),
        "account_id": number("account_id", "bigint"),
        "store_code": F.try_variant_get(rec, "$.store_code", "string"),
        "status": F.try_variant_get(rec, "$.status", "string"),
        "amount": number("amount", "decimal(12,2)"),
        "currency": F.try_variant_get(rec, "$.currency", "string"),
        "note": F.try_variant_get(rec, "$.note", "string"),
    }


def record_problems(rec: Column) -> Column:
    """Array of record-level problems: missing_id and bad_time."""
    fields = record_fields(rec)
    return F.array_compact(
        F.array(
            F.when(fields["id"].isNull(), F.lit("missing_id")),
            F.when(fields["utc_created_dttm"].isNull(), F.lit("bad_time")),
        )
    )


def parse_drop_records(lines: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """Typed payment records of drop lines, with the ``keep`` columns of their line."""
    recs = explode_records(classify_lines(lines.select(*keep, line_col), line_col))
    fields = record_fields(F.col("_rec"))
    return recs.select(*keep, *[fields[c].alias(c) for c in RECORD_COLUMNS])


def record_keys(rec: Column) -> Column:
    """Top-level keys of a record; a key holding null counts as present."""
    return F.map_keys(F.try_variant_get(rec, "$", "map<string,variant>"))


def drop_date(path: Column) -> Column:
    """The data day in a drop folder name such as ``raw/shop/payments_2024-02-29.json``."""
    return F.to_date(F.regexp_extract(path, r"_(\d{4}-\d{2}-\d{2})\.json/?$", 1), "yyyy-MM-dd")
