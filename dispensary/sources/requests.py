"""Decode the storefront's raw request log into typed change rows.

Each POST row of the log becomes one change row keyed by ``seq`` (its log_id):
JSON bodies are parsed with Spark's VARIANT parser, form bodies are split on
``&`` and ``=`` and URL-decoded, all as Column expressions on executors. A
body that cannot be decoded is kept with status ``malformed``.

Operators read single fields with :func:`field` (first value of a key) and
repeated ones with :func:`field_values`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.sources.tables import Tables, tables_of

JSON = "application/json"
FORM = "application/x-www-form-urlencoded"

FIELD = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
FIELDS = T.ArrayType(FIELD)


#: The next number outside strings, after all that stands before it.
NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _value_text(value: Column, quoted: Column) -> Column:
    """A JSON value as text: strings unquoted, numbers as written, null as NULL."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(is_number, quoted.try_cast("string")).when(~F.is_variant_null(value), value.try_cast("string"))


def _json_fields(body: Column) -> tuple[Column, Column]:
    """(decodable, fields) of a JSON body that must be a single object and nothing more.

    The parser stops after the first value. Text behind it shows when the body is
    read as the only item of a list and as the only value of an object. It also rewrites
    numbers, so their text comes from a copy of the body in which each number is a string.
    """
    parsed = F.try_parse_json(body)
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).try_cast("array<variant>")
    enclosed = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    is_object = F.coalesce(
        F.schema_of_variant(parsed).startswith("OBJECT") & (F.size(alone) == 1) & enclosed.isNotNull(), F.lit(False)
    )
    quoted = F.try_parse_json(F.regexp_replace(body, NUMBER, '$1"$2"'))

    def items(value: Column, like: Column) -> Column:
        is_array = F.coalesce(F.schema_of_variant(like).startswith("ARRAY"), F.lit(False))
        return F.when(is_array, value.try_cast("array<variant>")).otherwise(F.array(value))

    def expand(entry: Column, same: Column) -> Column:
        pairs = F.arrays_zip(items(entry["value"], entry["value"]).alias("value"), items(same["value"], entry["value"]).alias("quoted"))
        return F.transform(
            pairs,
            lambda pair, i: F.struct(
                entry["key"].alias("name"), i.alias("pos"), _value_text(pair["value"], pair["quoted"]).alias("value")
            ),
        )

    entries = [F.map_entries(v.try_cast("map<string,variant>")) for v in (parsed, quoted)]
    return is_object, F.flatten(F.zip_with(*entries, expand))


def _form_fields(body: Column) -> tuple[Column, Column]:
    """(decodable, fields) of an x-www-form-urlencoded body."""
    pairs = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, "&"))
    decoded = F.transform(
        pairs,
        lambda pair, i: F.struct(
            F.when(pair.contains("="), F.try_url_decode(F.substring_index(pair, "=", 1))).alias("name"),
            i.alias("pos"),
            F.when(
                pair.contains("="),
                F.try_url_decode(F.regexp_extract(pair, "^[^=]*=(.*)$", 1)),
            ).alias("value"),
        ),
    )
    ok = F.forall(decoded, lambda f: f["name"].isNotNull() & f["value"].isNotNull())
    return ok, decoded


def decode_bodies(log: DataFrame) -> DataFrame:
    """seq, path, ts, status and sorted fields for every distinct POST log row."""
    return decode_posts(log.where(F.col("http_method") == "POST").dropDuplicates(["log_id"]))


def decoded_body() -> tuple[Column, Column]:
    """(decodable, fields) of a log row's body, read as its content type says."""
    body = F.col("body")
    json_ok, json_fields = _json_fields(body)
    form_ok, form_fields = _form_fields(body)
    kind = F.col("content_type")
    ok = (
        F.when(body.isNull(), F.lit(False))
        .when(kind == JSON, json_ok)
        .when(kind == FORM, form_ok)
        .otherwise(F.lit(False))
    )
    return ok, F.when(kind == JSON, json_fields).otherwise(form_fields)


def decode_posts(posts: DataFrame) -> DataFrame:
    """Decode POST log rows as they come (no de-duplication); works on streams too."""
    ok, raw = decoded_body()
    ordered = F.transform(
        F.array_sort(raw), lambda f: F.struct(f["name"].alias("name"), f["value"].alias("value"))
    )
    return posts.select(
        F.col("log_id").alias("seq"),
        "path",
        "ts",
        F.when(ok, "ok").otherwise("malformed").alias("status"),
        F.when(ok, ordered).otherwise(F.lit(None).cast(FIELDS)).alias("fields"),
    )


def decode_change_requests(db: "Tables | SparkSession", root: str | None = None) -> DataFrame:
    """One typed change row per distinct POST request of the log; undecodable ones marked malformed."""
    db = tables_of(db, root)
    return decode_bodies(db.activity_log).select("seq", "path", "status", "fields")


def write_decoded(decoded: DataFrame, out: str, rejects: str) -> None:
    """Decoded rows partitioned by path, and malformed requests in a reject folder."""
    decoded.where(F.col("status") == "ok").write.mode("overwrite").partitionBy("path").parquet(out)
    decoded.where(F.col("status") != "ok").write.mode("overwrite").parquet(rejects)


def requests(db: Tables, paths: Iterable[str]) -> DataFrame:
    """Decodable requests of the given paths: seq, path, ts, fields."""
    paths = list(paths)
    return (
        decode_bodies(db.activity_log.where(F.col("path").isin(paths)))
        .where(F.col("status") == "ok")
        .select("seq", "path", "ts", "fields")
    )


def field(name: str, fields: str = "fields") -> Column:
    """First value of a key, NULL when absent."""
    return F.try_element_at(F.filter(F.col(fields), lambda f: f["name"] == F.lit(name)), F.lit(1))["value"]


def field_values(name: str, fields: str = "fields") -> Column:
    """All values of a key in order (empty when absent)."""
    return F.transform(F.filter(F.col(fields), lambda f: f["name"] == F.lit(name)), lambda f: f["value"])


def has(name: str) -> Column:
    """The key is present with a non-NULL, non-empty value."""
    value = field(name)
    return value.isNotNull() & (value != "")


def blank_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def as_long(col: Column) -> Column:
    return col.try_cast("bigint")


def as_quantity(col: Column) -> Column:
    """A whole number; one beyond 64 bits counts as the largest, which no stock can serve."""
    huge = F.trim(col).rlike("^[+]?[0-9]{19,}$")
    return F.coalesce(as_long(col), F.when(huge, F.lit(2**63 - 1)))


def as_money(col: Column) -> Column:
    return col.try_cast("decimal(10,2)")
