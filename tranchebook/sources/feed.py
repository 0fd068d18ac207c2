"""Parse the JSON responses of the positions and transactions feeds inside the JVM.

A response is ``{"<endpoint>": [record, ...]}``. An invalid value must null only its own column, so
all fields are read as strings and cast afterwards. When reading strings, however, Spark reformats
numbers (``1.50`` becomes ``1.5``, and long amounts lose precision) and cannot distinguish ``true``
from ``"true"``. Each string and number is therefore first rewritten as a string with a marker
prefix: ``{"a": 1.50}`` becomes ``{"=a": "=1.50"}``. This preserves every digit, keeps malformed
JSON malformed, and lets the first character of any value identify its JSON type.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tranchebook.functions.dates import parse_iso_date, parse_utc_timestamp
from tranchebook.functions.numbers import parse_integer, parse_number
from tranchebook.operators.joins import lookup
from tranchebook.scratch import checkpoint
from tranchebook.sources import schemas
from tranchebook.sources.tables import repartition_for_decoding

POSITIONS = "positions"
TRANSACTIONS = "basisTransactions"

_MIN_HTTP_ERROR_STATUS = 400
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_VALUE_MARKER = "="
_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_JSON_NUMBER = (
    r"(-?(?<![0-9])(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
)
# An unterminated string consumes the rest of the input; otherwise each quote in it would trigger
# another scan to the end. Its opening quote is kept in the marked string, so the JSON stays invalid.
_UNCLOSED_STRING = r'(")(?s:.*+)'
_JSON_TOKEN = f"{_JSON_STRING}|{_JSON_NUMBER}|{_UNCLOSED_STRING}"


def read_response_files(
    spark: SparkSession, path: str, endpoint: str, request_date: date
) -> DataFrame:
    """Read saved response bodies, one per file, as ``feed_responses`` rows.

    ``response_id`` is a hash of the file path, so it is stable but implies no ordering.
    """
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("response_id"),
        F.lit(endpoint).alias("endpoint"),
        F.lit(request_date).alias("request_date"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("payload"),
    )


def filter_responses(
    responses_df: DataFrame, endpoint: str, request_date: date | None = None
) -> DataFrame:
    """Filter responses by endpoint and, optionally, request date. Apply this before parsing."""
    endpoint_df = responses_df.filter(F.col("endpoint") == endpoint)
    return (
        endpoint_df
        if request_date is None
        else endpoint_df.filter(F.col("request_date") == request_date)
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add either a rejection ``reason`` or the parsed array ``elements`` to each response.

    The reason is ``request_failed``, ``bad_json`` or ``missing_key``. A truncated body is rejected
    entirely, since the number of lost records is unknown. Only rejected responses keep their
    ``payload``. The functions below take this result as ``opened``.
    """
    succeeded = F.coalesce(F.col("http_status") < _MIN_HTTP_ERROR_STATUS, F.lit(False))
    marked_json = F.regexp_replace("payload", _JSON_TOKEN, f'"{_VALUE_MARKER}$1$2$3"')
    envelope = _parse_single_json_value(F.col("_marked"), "map<string,string>")
    records_json = _get_last_value(envelope, F.concat(F.lit(_VALUE_MARKER), "endpoint"))
    is_array = F.col("_listing").startswith("[")
    is_valid_json = _parse_single_json_value(F.col("_marked"), "string").isNotNull()
    reason = (
        F.when(~succeeded, "request_failed")
        .when(is_array, None)
        .when(is_valid_json, "missing_key")
        .otherwise("bad_json")
    )
    return (
        repartition_for_decoding(responses_df, "response_id")
        .withColumn("_marked", F.when(succeeded, marked_json))
        .withColumn("_listing", records_json)
        .withColumn("reason", reason)
        .withColumn(
            "elements", F.when(is_array, F.from_json("_listing", "array<string>"))
        )
        .withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
        .drop("_marked", "_listing")
    )


def rejected_replies(opened: DataFrame) -> DataFrame:
    """Return the rejected responses with their payload and rejection reason."""
    return opened.filter(F.col("reason").isNotNull()).drop("elements")


def position_records(opened: DataFrame) -> DataFrame:
    """Return typed records from accepted position responses, as of their request date."""
    records_df = extract_typed_records(opened, POSITIONS, schemas.POSITION_RECORD)
    return records_df.withColumnRenamed("request_date", "as_of_date")


def transaction_records(opened: DataFrame) -> DataFrame:
    """Return typed transactions from accepted responses, including old and cancelled versions."""
    return extract_typed_records(opened, TRANSACTIONS, schemas.TRANSACTION_RECORD)


def extract_typed_records(
    opened: DataFrame, endpoint: str, schema: StructType
) -> DataFrame:
    """Return one row per record of an endpoint, reading each column from its camelCase JSON key."""
    json_keys = {
        field.name: _VALUE_MARKER + _to_camel_case(field.name) for field in schema
    }
    string_schema = schemas.columns(
        **{name: schemas.TEXT for name in json_keys.values()}
    )
    lineage_cols = schemas.RECORD_LINEAGE.names
    raw_df = _explode_records(opened.filter(F.col("endpoint") == endpoint)).select(
        *lineage_cols, F.inline_outer(F.array(F.from_json("record", string_schema)))
    )
    typed_cols = [
        _cast_json_value(F.col(json_keys[f.name]), f.dataType).alias(f.name)
        for f in schema
    ]
    return raw_df.select(*lineage_cols, *typed_cols)


def profile_fields(opened: DataFrame) -> DataFrame:
    """Count the records that contain each field, and those where it is null, by endpoint and date."""
    group_keys = ["endpoint", "request_date"]
    field_entries = F.map_entries(F.from_json("record", "map<string,string>"))
    # Append a null entry to each record so the total record count is computed in the same pass.
    entries = F.array_append(_deduplicate_entries(F.col("sent")), F.lit(None))
    counts_df = (
        _explode_records(opened)
        .select(*group_keys, field_entries.alias("sent"))
        .select(*group_keys, F.inline_outer(entries))
        .groupBy(*group_keys, _strip_marker(F.col("key")).alias("field_name"))
        .agg(
            F.count("*").alias("records_with_field"),
            F.count_if(F.col("value").isNull()).alias("records_null"),
        )
    )
    counts_df = checkpoint(counts_df)
    is_total = F.col("field_name").isNull()
    totals_df = (
        counts_df.filter(is_total)
        .select(*group_keys, "records_with_field")
        .toDF(*group_keys, "records_total")
    )
    return lookup(counts_df.filter(~is_total), totals_df, group_keys)


def _explode_records(opened: DataFrame) -> DataFrame:
    """Return one row per JSON object. Other elements are dropped but count toward ``record_pos``."""
    return (
        opened.select(
            "response_id", "endpoint", "request_date", F.posexplode_outer("elements")
        )
        .withColumns({"record_pos": F.col("pos") + 1, "record": F.col("col")})
        .filter(F.col("record").startswith("{"))
    )


def _parse_single_json_value(marked_json: Column, value_type: str) -> Column:
    """Parse exactly one marked JSON value into a struct's ``value`` field; otherwise return null.

    ``from_json`` ignores anything after the first complete value. The input is therefore wrapped
    in an object, and accepted only if it is followed directly by an unmarked sentinel key.
    """
    wrapped = F.concat(F.lit('{"body":'), marked_json, F.lit(',"end":null}'))
    parsed = F.array(
        F.from_json(wrapped, f"map<string,{value_type}>", _STRICT_JSON_OPTIONS)
    )
    validated = F.filter(
        parsed, lambda fields: F.map_keys(fields) == F.lit(["body", "end"])
    )
    return F.get(F.map_entries(F.get(validated, 0)), 0)


def _get_last_value(envelope: Column, key: Column) -> Column:
    """Look up ``key`` in the ``value`` map of ``envelope``, using the last of any duplicates."""
    matches = F.filter(
        F.map_entries(envelope["value"]), lambda entry: entry["key"] == key
    )
    return F.try_element_at(matches, F.lit(-1))["value"]


def _deduplicate_entries(entries: Column) -> Column:
    """Deduplicate map entries by key, keeping the last occurrence."""
    keys, size = entries["key"], F.size(entries)
    deduplicated = F.filter(
        entries,
        lambda entry, i: F.array_position(F.reverse(keys), entry["key"]) == size - i,
    )
    return F.when(F.size(F.array_distinct(keys)) == size, entries).otherwise(
        deduplicated
    )


def _strip_marker(value: Column) -> Column:
    """Return the original text of a marked JSON string or number; null for any other value."""
    return F.when(
        value.startswith(_VALUE_MARKER), F.substr(value, F.lit(len(_VALUE_MARKER) + 1))
    )


def _cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a marked JSON value to ``data_type``, returning null if it cannot be converted."""
    if data_type == schemas.BOOLEAN:
        return value.try_cast(data_type)
    text = _strip_marker(value)
    if data_type == schemas.TEXT:
        return text
    if data_type == schemas.DATE:
        return parse_iso_date(F.substring(text, 1, len("yyyy-MM-dd")))
    if data_type == schemas.TIMESTAMP:
        return parse_utc_timestamp(text)
    if data_type == schemas.LONG:
        return parse_integer(text)
    return parse_number(text, data_type)


def _to_camel_case(name: str) -> str:
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)
