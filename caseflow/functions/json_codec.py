"""JSON codecs for case and survey events, all on Spark's JSON and variant functions.

Strictness: Spark's JSON readers stop after the first complete value, so text such
as ``{"a":"x"} junk`` would parse.  ``single_json_value`` closes that gap by parsing
the text twice more, wrapped once as an array element and once as an object
member; trailing text breaks at least one of the two wrappers.  Both wrappers use
skip-parsers (``json_array_length``, ``json_object_keys``) that do not build values.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.schemas import (
    CASE_EVENT_SCHEMA,
    CASE_FIELDS,
    CASE_MESSAGE_ORDER,
    SURVEY_MESSAGE_ORDER,
    SURVEY_WIRE_FIELDS,
    SURVEY_WIRE_SCORES,
)

OBJECT_FIELDS_TYPE = "map<string,variant>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once.

    Spark computes a column anew for every higher-order function that mentions it, and in a
    lambda even for every element; for parsed JSON that is nearly all of the work.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def single_json_value(v) -> Column:
    """True when the text is exactly one JSON value (surrounding white space allowed)."""
    v = _col(v)
    as_element = F.json_array_length(F.concat(F.lit("["), v, F.lit("]")))
    as_member = F.json_object_keys(F.concat(F.lit('{"k":'), v, F.lit("}")))
    # Spark's parser also takes 'text' for a string; valid JSON has no apostrophe outside "..."
    outside = F.regexp_replace(v, r'"(?:[^"\\]|\\.)*+"', "")
    quoted = F.contains(v, F.lit("'")) & F.contains(outside, F.lit("'"))
    return F.coalesce((as_element == 1) & as_member.isNotNull() & ~quoted, F.lit(False))


def single_json_object(v) -> Column:
    """True when the text is exactly one JSON object."""
    v = _col(v)
    return single_json_value(v) & F.coalesce(F.json_object_keys(v).isNotNull(), F.lit(False))


def single_json_array(v) -> Column:
    """True when the text is exactly one JSON array."""
    v = _col(v)
    return single_json_value(v) & F.coalesce(F.json_array_length(v).isNotNull(), F.lit(False))


def object_fields(v) -> Column:
    """The object's members as map<string, variant>; NULL when not one JSON object."""
    v = _col(v)
    return F.when(single_json_object(v), F.from_json(v, OBJECT_FIELDS_TYPE))


def field_types(v) -> Column:
    """array<struct<field, json_type>>: an object's members with their JSON type; NULL when not one JSON object."""

    def json_type(value: Column) -> Column:
        return parsed_once(F.coalesce(F.schema_of_variant(value), F.lit("VOID")), lambda kind: (
            F.when(kind == "STRING", "string").when(kind == "VOID", "null").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")))

    return parsed_once(object_fields(v), lambda fields: F.transform(
        F.array_distinct(F.map_keys(fields)),
        lambda name: F.struct(name.alias("field"), json_type(F.element_at(fields, name)).alias("json_type"))))


def array_of_objects(v) -> Column:
    """array<map<string, variant>> when the text is one JSON array of objects, else NULL."""
    v = _col(v)
    return F.when(single_json_array(v), F.from_json(v, f"array<{OBJECT_FIELDS_TYPE}>"))


def _member(fields: Column, name: str) -> Column:
    """Value of one member; NULL when absent."""
    return F.try_element_at(fields, F.lit(name))


def _allowed(names):
    return F.array(*[F.lit(n) for n in names])


def has_unknown_field(fields: Column, allowed_names) -> Column:
    allowed = _allowed(allowed_names)
    return F.exists(F.map_keys(fields), lambda k: ~F.array_contains(allowed, k))


def _is_string_or_null(x: Column) -> Column:
    return x.isNull() | F.schema_of_variant(x).isin("STRING", "VOID")


def _integer_text(s: Column) -> Column:
    return s.rlike(r"^-?[0-9]+\z") & s.try_cast("int").isNotNull()


def _is_score(x: Column) -> Column:
    """A JSON integer, a string holding an integer, or null."""
    kind = F.schema_of_variant(x)
    as_int = F.try_variant_get(x, "$", "int")
    as_text = F.try_variant_get(x, "$", "string")
    return (
        x.isNull()
        | (kind == "VOID")
        | ((kind == "BIGINT") & as_int.isNotNull())
        | ((kind == "STRING") & F.coalesce(_integer_text(as_text), F.lit(False)))
    )


def score_value(x: Column) -> Column:
    """Integer value of a score that passed the strict check."""
    return F.try_variant_get(x, "$", "int")


def case_fields_wrong_type(fields: Column) -> Column:
    return F.exists(F.map_values(fields), lambda x: ~_is_string_or_null(x))


def survey_fields_wrong_type(fields: Column) -> Column:
    scores = _allowed(SURVEY_WIRE_SCORES)
    return F.exists(
        F.map_entries(fields),
        lambda e: F.when(F.array_contains(scores, e["key"]), ~_is_score(e["value"])).otherwise(
            ~_is_string_or_null(e["value"])
        ),
    )


def case_message_reason(v) -> Column:
    """First rule a case message breaks: null_value, bad_json, unknown_field, wrong_type; NULL if none."""
    return parsed_once(object_fields(v), lambda fields: case_fields_reason(_col(v), fields))


def case_fields_reason(v: Column, fields: Column) -> Column:
    """``case_message_reason`` of a message whose members are parsed already."""
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(fields.isNull(), F.lit("bad_json"))
        .when(has_unknown_field(fields, CASE_FIELDS), F.lit("unknown_field"))
        .when(case_fields_wrong_type(fields), F.lit("wrong_type"))
    )


def survey_message_reason(v) -> Column:
    """First rule a survey message breaks: null_value, bad_json, unknown_field, wrong_type; NULL if none."""
    return parsed_once(object_fields(v), lambda fields: survey_fields_reason(_col(v), fields))


def survey_fields_reason(v: Column, fields: Column) -> Column:
    """``survey_message_reason`` of a message whose members are parsed already."""
    return (
        F.when(v.isNull(), F.lit("null_value"))
        .when(fields.isNull(), F.lit("bad_json"))
        .when(has_unknown_field(fields, SURVEY_WIRE_FIELDS), F.lit("unknown_field"))
        .when(survey_fields_wrong_type(fields), F.lit("wrong_type"))
    )


def decode_case_lenient(v) -> Column:
    """Struct of the eleven case fields as text; all NULL unless the value is one JSON object.

    Unknown fields are ignored; a non-string value gives its JSON text.
    """
    v = _col(v)
    return F.when(single_json_object(v), F.from_json(v, CASE_EVENT_SCHEMA))


def case_columns_from_fields(fields: Column):
    """The eleven case columns from a strictly checked map of members."""
    return [F.try_variant_get(_member(fields, f), "$", "string").alias(f) for f in CASE_FIELDS]


def survey_values(fields: Column) -> dict:
    """Table column name -> value, from a strictly checked map of survey members
    (scores as integers, the rest as text)."""
    def text(f):
        return F.try_variant_get(_member(fields, f), "$", "string")

    return {
        "survey_id": text("survey_id"),
        "case_no": text("case_no"),
        "survey_timestamp": text("survey_timestamp"),
        "q1": score_value(_member(fields, "Q1")),
        "q2": score_value(_member(fields, "Q2")),
        "q3": score_value(_member(fields, "Q3")),
        "q4": text("Q4"),
        "q5": score_value(_member(fields, "Q5")),
    }


def survey_columns_from_fields(fields: Column):
    """survey_id, case_no, survey_timestamp, q1..q5 from a strictly checked map of members."""
    return [c.alias(name) for name, c in survey_values(fields).items()]


def encode_case() -> Column:
    """Compact JSON of a case event in producer field order; NULL fields are left out."""
    return F.to_json(F.struct(*[F.col(f).cast(T.StringType()).alias(f) for f in CASE_MESSAGE_ORDER]))


def encode_survey() -> Column:
    """Compact JSON of a survey in producer field order: integer scores, text otherwise; NULLs left out."""
    source = {"Q1": "q1", "Q2": "q2", "Q3": "q3", "Q4": "q4", "Q5": "q5"}
    parts = []
    for f in SURVEY_MESSAGE_ORDER:
        c = F.col(source.get(f, f))
        c = c.cast("int") if f in SURVEY_WIRE_SCORES else c.cast("string")
        parts.append(c.alias(f))
    return F.to_json(F.struct(*parts))
