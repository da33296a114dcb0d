"""The legacy JSON order archive.

Each document is one order: ``{id, user_id, total_amount, order_date,
items: [{product_id, productName, quantity, price}]}`` with ISO-8601 UTC
dates, pretty-printed or on one line.  Bodies are parsed into Spark's
``VARIANT`` type, which keeps the JSON type of every value, so a number sent
as a string is caught instead of being coerced.  Everything stays inside
the JVM: no Python touches a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_spark import schemas

#: Variant type names of JSON integers and of JSON numbers.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})$"

LINE_FIELDS = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("price", schemas.MONEY)])

def _is_integer(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")


def _is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _is_null_or_absent(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def _field(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _item_ok(e: Column) -> Column:
    name = _field(e, "$.productName")
    return (F.schema_of_variant(e).startswith("OBJECT")
            & F.coalesce(_is_integer(_field(e, "$.product_id")), F.lit(False))
            & F.try_variant_get(e, "$.product_id", "bigint").isNotNull()
            & F.coalesce(_is_integer(_field(e, "$.quantity")), F.lit(False))
            & F.try_variant_get(e, "$.quantity", "int").isNotNull()
            & F.coalesce(_is_number(_field(e, "$.price")), F.lit(False))
            & F.try_variant_get(e, "$.price", "decimal(38,10)").isNotNull()
            & (_is_null_or_absent(name) | (F.schema_of_variant(name) == "STRING")))


def check_documents(docs: DataFrame) -> DataFrame:
    """Parse and type every body; ``reason`` is null for a valid document.

    Columns: ``doc_id, reason, order_id, user_id, order_date, total_amount,
    items`` where ``items`` is ``array<struct<product_id, product_name,
    quantity, price>>``.  Amounts are rounded half up to cents; the date is
    converted to UTC wall clock.
    """
    v = F.try_parse_json(F.col("body"))
    parsed = docs.select("doc_id", v.alias("v"))
    v = F.col("v")
    id_v, user_v = _field(v, "$.id"), _field(v, "$.user_id")
    total_v, date_v = _field(v, "$.total_amount"), _field(v, "$.order_date")
    items_arr = F.try_variant_get(v, "$.items", "array<variant>")
    date_text = F.try_variant_get(v, "$.order_date", "string")
    total = F.round(F.try_variant_get(v, "$.total_amount", "decimal(38,10)"), 2).try_cast(schemas.MONEY)
    instant = date_text.try_cast("timestamp")
    # counted from the epoch, so that no clock change of the session's zone can move it
    order_date = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.unix_micros(instant).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)"))
    reason = (F.when(v.isNull(), F.lit("unparsable"))
              .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not_an_object"))
              .when(~F.coalesce(_is_integer(id_v), F.lit(False))
                    | F.try_variant_get(v, "$.id", "bigint").isNull(), F.lit("bad_id"))
              .when(~F.coalesce(_is_number(total_v), F.lit(False)) | total.isNull(),
                    F.lit("bad_total_amount"))
              .when((F.coalesce(F.schema_of_variant(date_v), F.lit("")) != "STRING")
                    | ~F.coalesce(date_text.rlike(_ISO_UTC), F.lit(False)) | order_date.isNull(),
                    F.lit("bad_order_date"))
              .when(~(_is_null_or_absent(user_v)
                      | (F.coalesce(_is_integer(user_v), F.lit(False))
                         & F.try_variant_get(v, "$.user_id", "bigint").isNotNull())),
                    F.lit("bad_user_id"))
              .when(items_arr.isNull(), F.lit("bad_items"))
              .when(~F.forall(items_arr, _item_ok), F.lit("bad_item")))
    items = F.transform(items_arr, lambda e: F.struct(
        F.try_variant_get(e, "$.product_id", "bigint").alias("product_id"),
        F.try_variant_get(e, "$.productName", "string").alias("product_name"),
        F.try_variant_get(e, "$.quantity", "int").alias("quantity"),
        F.round(F.try_variant_get(e, "$.price", "decimal(38,10)"), 2).try_cast(schemas.MONEY).alias("price")))
    return parsed.select(
        "doc_id", reason.alias("reason"),
        F.try_variant_get(v, "$.id", "bigint").alias("order_id"),
        F.try_variant_get(v, "$.user_id", "bigint").alias("user_id"),
        order_date.alias("order_date"), total.alias("total_amount"),
        items.cast(T.ArrayType(LINE_FIELDS)).alias("items"))


def split_documents(checked: DataFrame) -> dict[str, DataFrame]:
    """Quarantine, duplicates, headers and lines from :func:`check_documents` output.

    Among valid documents sharing an order id the lowest ``doc_id`` is kept
    and the others are reported as duplicates.  A kept document without
    items gives one line row with null line fields.
    """
    quarantine = checked.where(F.col("reason").isNotNull()).select("doc_id", "reason")
    valid = checked.where(F.col("reason").isNull())
    first = valid.groupBy("order_id").agg(F.min("doc_id").alias("kept_doc_id"))
    ranked = valid.join(first, "order_id", "inner")
    kept = (ranked.where(F.col("doc_id") == F.col("kept_doc_id")).drop("kept_doc_id")
            .dropDuplicates(["order_id"]))
    duplicates = (ranked.where(F.col("doc_id") != F.col("kept_doc_id"))
                  .select("doc_id", "order_id", "kept_doc_id"))
    headers = kept.select("order_id", "doc_id", "user_id", "order_date", "total_amount")
    lines = kept.select("order_id", "doc_id", "user_id", "order_date", "total_amount",
                        F.posexplode_outer("items").alias("pos", "item"))
    lines = lines.select(
        "order_id", "doc_id", "user_id", "order_date", "total_amount",
        F.when(F.col("item").isNotNull(), (F.col("pos") + 1).cast("int")).alias("line_no"),
        F.col("item.product_id").alias("product_id"), F.col("item.product_name").alias("product_name"),
        F.col("item.quantity").alias("quantity"), F.col("item.price").alias("price"))
    return {"quarantine": quarantine, "duplicates": duplicates, "headers": headers, "lines": lines}


def read_order_documents(spark: SparkSession, path: str, layout: str = "lines") -> DataFrame:
    """Read archive files into ``doc_id, body`` rows for :func:`check_documents`.

    ``layout="lines"``: JSON Lines, one document per line, which Spark
    splits across tasks; ``doc_id`` hashes the file name and the line, so
    it is the same on every run (identical lines of one file share it and
    count as one document).  ``layout="whole"``: each file holds one
    pretty-printed document or a JSON array of them and is read whole;
    ``doc_id`` hashes the file name and the array position.  A file or line
    that does not parse is kept as one body and quarantined.
    """
    if layout == "lines":
        raw = spark.read.text(path)
        return (raw.where(F.trim(F.col("value")) != "")
                .select(F.xxhash64(F.input_file_name(), F.col("value")).alias("doc_id"),
                        F.col("value").alias("body")))
    if layout != "whole":
        raise ValueError(f"unknown archive layout {layout!r}")
    raw = spark.read.option("wholetext", "true").text(path)
    docs = raw.select(F.input_file_name().alias("_file"), F.col("value").alias("body"))
    arr = F.try_variant_get(F.try_parse_json(F.col("body")), "$", "array<variant>")
    exploded = docs.select("_file", "body", F.posexplode_outer(arr).alias("pos", "doc"))
    return exploded.select(
        F.xxhash64("_file", F.coalesce(F.col("pos"), F.lit(-1))).alias("doc_id"),
        F.coalesce(F.to_json(F.col("doc")), F.col("body")).alias("body"))
