"""BACnet point catalogs: renaming, type decoding, normalization, matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridkeep.functions.text import drop_last_char, hyphen_to_camel, lenient_int

# BACnet object-type codes of data-exchange files and their camel-case names.
POINT_TYPE_CODES = {
    0: "analogInput",
    1: "analogOutput",
    2: "analogValue",
    3: "binaryInput",
    4: "binaryOutput",
    5: "binaryValue",
    13: "multiStateInput",
    14: "multiStateOutput",
    19: "multiStateValue",
}

_NOT_POLLED_TYPES = ("file", "device")


def type_code_map() -> Column:
    """Literal map from BACnet object-type code to name."""
    return F.create_map(*[x for code, name in POINT_TYPE_CODES.items() for x in (F.lit(code), F.lit(name))])


def decode_type_code(code: Column) -> Column:
    """Name of a numeric object-type code; NULL for any other code."""
    return F.try_element_at(type_code_map(), code)


def normalize_type(t: Column) -> Column:
    """Numeric codes to names, hyphenated words to camel case; other text (and NULL) unchanged."""
    numeric = t.rlike(r"^\s*\d+\s*$")
    decoded = decode_type_code(lenient_int(t))
    return F.when(numeric & decoded.isNotNull(), decoded).otherwise(hyphen_to_camel(t))


def normalize_object_id(oid: Column) -> Column:
    """'(type, n)' gives n (second comma piece less its last character, trimmed); plain integers stay."""
    paren = lenient_int(F.trim(drop_last_char(F.get(F.split(oid, ","), 1))))
    return F.when(F.trim(oid).startswith("("), paren).otherwise(lenient_int(oid))


def select_rename_tag(points: DataFrame, kind: str = "template") -> DataFrame:
    """Catalog column names and the building tag for one kind of point file; values untouched."""
    return points.where(F.col("source_kind") == kind).select(
        "file",
        "row_no",
        "name",
        "type",
        "object_id",
        "description",
        "building_id",
        "building_name",
        F.lit(kind).alias("source"),
    )


def decode_point_types(points: DataFrame) -> DataFrame:
    """Data-exchange rows with a known numeric type code; all others are dropped."""
    code = lenient_int(F.col("type"))
    return (
        points.where(F.col("source_kind") == "ede")
        .select("file", "row_no", code.alias("code"))
        .withColumn("type_name", decode_type_code(F.col("code")))
        .where(F.col("type_name").isNotNull())
    )


def normalize_point_list(points: DataFrame) -> DataFrame:
    """Camel-case types and integer object ids for template and export rows."""
    return points.where(F.col("source_kind").isin("template", "export")).select(
        "file",
        "row_no",
        hyphen_to_camel(F.col("type")).alias("type_norm"),
        normalize_object_id(F.col("object_id")).alias("object_id_norm"),
    )


def point_catalog(points: DataFrame, *more: str) -> DataFrame:
    """All three kinds of point files as one catalog of named, typed points per building.

    Data-exchange rows must carry one of the known codes; other kinds keep
    every row.  Repeated points stay (the catalog is appended, not merged).
    ``more`` names further columns to keep.
    """
    norm_type = normalize_type(F.col("type"))
    kept = points.where(
        (F.col("source_kind") != "ede") | decode_type_code(lenient_int(F.col("type"))).isNotNull()
    )
    return kept.select(
        "file",
        "row_no",
        "building_id",
        "building_name",
        "name",
        norm_type.alias("type"),
        normalize_object_id(F.col("object_id")).alias("object_id"),
        "description",
        *more,
    )


def filter_points(catalog: DataFrame, name_pattern: str = "(?i)temp", exclude_types=_NOT_POLLED_TYPES) -> DataFrame:
    """Points whose name matches a regular expression, without file and device objects (NULL types kept)."""
    keep_type = F.col("type").isNull() | ~F.col("type").isin(*exclude_types)
    return catalog.where(keep_type & F.col("name").rlike(name_pattern)).select("file", "row_no", "building_id", "name", "type")


def _normalized_kind(points: DataFrame, kind: str) -> DataFrame:
    return points.where(F.col("source_kind") == kind).select(
        "file",
        "row_no",
        "building_id",
        "name",
        "present_value",
        normalize_type(F.col("type")).alias("type"),
        normalize_object_id(F.col("object_id")).alias("object_id"),
    )


def match_catalogs(points: DataFrame) -> DataFrame:
    """Declared (template) points paired with discovered (export) points by building, type and object id.

    NULL keys match each other, as a dataframe merge does; the null-safe
    equality still plans as a hash or sort-merge equi-join.
    """
    d = _normalized_kind(points, "template").alias("d")
    x = _normalized_kind(points, "export").alias("x")
    cond = (
        F.col("d.building_id").eqNullSafe(F.col("x.building_id"))
        & F.col("d.type").eqNullSafe(F.col("x.type"))
        & F.col("d.object_id").eqNullSafe(F.col("x.object_id"))
    )
    return d.join(x, cond, "inner").select(
        F.col("d.building_id").alias("building_id"),
        F.col("d.type").alias("type"),
        F.col("d.object_id").alias("object_id"),
        F.col("d.file").alias("declared_file"),
        F.col("d.row_no").alias("declared_row"),
        F.col("d.name").alias("declared_name"),
        F.col("x.file").alias("discovered_file"),
        F.col("x.row_no").alias("discovered_row"),
        F.col("x.name").alias("discovered_name"),
        F.col("x.present_value").alias("present_value"),
    )


def unmatched_rows(declared: DataFrame, discovered: DataFrame, cols=("building_id", "type", "object_id")) -> DataFrame:
    """Tuples occurring exactly once in both lists together (a tuple repeated on one side drops out)."""
    both = declared.select(*cols).unionByName(discovered.select(*cols))
    return both.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).drop("_n")


def unmatched_points(points: DataFrame) -> DataFrame:
    """Template and export points (normalized) that occur exactly once in both lists together."""
    return unmatched_rows(_normalized_kind(points, "template"), _normalized_kind(points, "export"))


def catalog_documents(catalog: DataFrame) -> DataFrame:
    """Catalog rows as JSON documents (NULL fields omitted, non-ASCII kept as UTF-8)."""
    doc = F.to_json(F.struct("name", "type", "object_id", "description", "building_id", "building_name"))
    return catalog.select("file", "row_no", doc.alias("doc"))


def point_audit(points: DataFrame, outcomes: DataFrame, exclude_types=_NOT_POLLED_TYPES) -> DataFrame:
    """Every point that a file lists or a visit polled: which kinds of file list it, and how it answered.

    Listings and polls are stacked and meet in one aggregate per point, where a NULL type or id equals another one.
    """
    point = ["building_id", "type", "object_id"]
    listed = point_catalog(points, "source_kind").select(*point, "name", "source_kind")
    polled = outcomes.where(F.col("point_no") >= 0).dropDuplicates(["visit_id", "point_no"]).select(
        "building_id",
        F.col("device_type").alias("type"),
        F.col("device_id").alias("object_id"),
        F.col("device_name").alias("name"),
        F.struct("date", "visit_id", "point_no").alias("read"),
        "successful",
        "value",
    )
    both = listed.unionByName(polled, allowMissingColumns=True)
    answered = F.when(F.col("successful"), F.col("read"))
    kinds = [F.coalesce(F.bool_or(F.col("source_kind") == k), F.lit(False)).alias(f"in_{k}") for k in ("template", "export", "ede")]
    return (
        both.where(F.col("type").isNull() | ~F.col("type").isin(*exclude_types))
        .groupBy(*point)
        .agg(
            F.min("name").alias("name"),
            *kinds,
            F.count("read").alias("reads"),
            F.count_if(~F.col("successful")).alias("failed"),
            F.max(answered)["date"].alias("last_answer"),
            F.max_by("value", answered).alias("last_value"),
        )
    )
