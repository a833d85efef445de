"""Parse and serialize task payloads: JSON objects identifying a task's repository and record."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fields are parsed as variants to distinguish the string "7" from the number 7.
_PAYLOAD_SCHEMA = "repository variant, id variant, meta struct<track_id: variant>"

# Fast path for canonical payloads without escape sequences. Nearly all payloads match, and
# splitting them on quotes is much cheaper than parsing them as JSON.
_PLAIN_STRING_PATTERN = r'"[^"\\\x00-\x1f]*"'
_PLAIN_PAYLOAD_PATTERN = (
    rf'\A\{{"id": {_PLAIN_STRING_PATTERN}, "meta": \{{(?:"track_id": {_PLAIN_STRING_PATTERN})?\}}, '
    rf'"repository": {_PLAIN_STRING_PATTERN}\}}\z'
)

# JSON's two-character escapes, except for the forward slash.
_SHORT_ESCAPES = {
    '"': r"\"",
    "\\": r"\\",
    "\b": r"\b",
    "\f": r"\f",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
}
_UNESCAPED_CHAR_PATTERN = r"[ !#-\[\]-~]"


def _is_valid_json(text: Column) -> Column:
    """Check whether the entire string is a single JSON value.

    Spark's parsers ignore trailing content after the first value. To detect it, wrap the string
    in an array with its hash as a sentinel. It is valid only if the second element is that hash.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.get(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(sentinel)


def with_payload_fields(df: DataFrame, payload_json: Column) -> DataFrame:
    """Add the payload's `shape` and its string fields `repository`, `ref_id` and `track_id`.

    `shape` is `empty`, `malformed`, `not_object` or `object`. A field is null if it is missing
    or not a string, or if the payload is not a JSON object.
    """
    df = df.withColumn(
        "_pieces",
        F.when(payload_json.rlike(_PLAIN_PAYLOAD_PATTERN), F.split(payload_json, '"')),
    )
    is_plain = F.isnotnull("_pieces")
    shape = (
        F.when(is_plain, "object")
        .when(payload_json.isNull() | (payload_json == ""), "empty")
        .when(~_is_valid_json(payload_json), "malformed")
        .when(payload_json.rlike(r"\A\s*\{"), "object")
        .otherwise("not_object")
    )
    parsed = F.when(
        ~is_plain, F.from_json(payload_json, _PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    df = df.withColumns({"shape": shape, "_members": parsed})

    def extract_field(path: str, fast_path_sql: str) -> Column:
        value = f"_members.{path}"
        is_string = f"schema_of_variant({value}) = 'STRING' AND shape = 'object'"
        return F.expr(
            f"coalesce({fast_path_sql}, if({is_string}, CAST({value} AS STRING), NULL))"
        )

    fields = {
        "repository": extract_field("repository", "element_at(_pieces, -2)"),
        "ref_id": extract_field("id", "_pieces[3]"),
        "track_id": extract_field(
            "meta.track_id", "if(_pieces[7] = 'track_id', _pieces[9], NULL)"
        ),
    }
    return df.withColumns(fields).drop("_pieces", "_members")


def _to_json_string(text: Column) -> Column:
    """Encode a nullable string as JSON using only printable ASCII."""
    short_escapes = F.from_json(
        F.lit(json.dumps(_SHORT_ESCAPES)), "map<string, string>"
    )

    def escape_segment(segment: Column) -> Column:
        code_units = F.lower(F.hex(F.encode(segment, "UTF-16BE")))
        unicode_escape = F.regexp_replace(code_units, "....", r"\\u$0")
        escape = F.coalesce(F.try_element_at(short_escapes, segment), unicode_escape)
        return F.when(segment.rlike(_UNESCAPED_CHAR_PATTERN), segment).otherwise(escape)

    segments = F.regexp_extract_all(text, F.lit(f"(?s){_UNESCAPED_CHAR_PATTERN}+|."), 0)
    body = F.array_join(F.transform(segments, escape_segment), "")
    return F.coalesce(F.concat(F.lit('"'), body, F.lit('"')), F.lit("null"))


def _format_payload(record_id: Column, meta: Column, repository: Column) -> Column:
    return F.format_string(
        '{"id": %s, "meta": %s, "repository": %s}', record_id, meta, repository
    )


def serialize_payload(payload: Column) -> Column:
    """Serialize struct(repository, id, meta) to canonical JSON: sorted keys, ASCII, nulls kept."""

    def format_entry(entry: Column) -> Column:
        return F.concat_ws(
            ": ", _to_json_string(entry["key"]), _to_json_string(entry["value"])
        )

    entries = F.array_join(
        F.transform(F.sort_array(F.map_entries(payload["meta"])), format_entry), ", "
    )
    meta = F.coalesce(F.concat(F.lit("{"), entries, F.lit("}")), F.lit("null"))
    payload_json = _format_payload(
        _to_json_string(payload["id"]), meta, _to_json_string(payload["repository"])
    )
    return F.when(payload.isNotNull(), payload_json)


def build_document_payload(hex_id: Column, repository: str) -> Column:
    """Build the canonical payload for a document embedding task."""
    quoted_id = F.concat(F.lit('"'), hex_id, F.lit('"'))
    meta = F.concat(F.lit('{"track_id": '), quoted_id, F.lit("}"))
    return _format_payload(quoted_id, meta, F.lit(json.dumps(repository)))
