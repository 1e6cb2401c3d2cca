"""Scoring-request payloads: JSON validation and mapping to snapshot-shaped rows.

Most payloads are plainly valid: they are read straight into typed columns.
The others are parsed once into Spark's VARIANT type, which keeps each JSON
value's own type (integer, decimal, double, string, boolean, null), and judged
field by field, which takes about ten times as long.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.schema import GENDERS, REQUEST_FIELDS, REQUEST_RANGES, SNAPSHOT_FIELDS

# Spark type for each payload field, by the snapshot column of the same words.
_SNAPSHOT_TYPES = {name.lower(): (name, dtype) for name, dtype in SNAPSHOT_FIELDS}


PARSED = "payload_v"


# A repeated key leaves a payload one JSON object; the last value counts.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def parsed_payload(payload: str | Column = "payload") -> Column:
    """The payload as VARIANT; NULL when it is not exactly one JSON value.

    The parser stops after the first value, so the payload is read as the first of two array
    elements, of which the second is its length: text after it breaks the array or adds to it.
    Only a payload with a bracket can close the array itself; such a payload must also stand as
    the first member of an object, where that bracket would be an error.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    length = F.length(p).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), p, F.lit("\n,"), length, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"payload":'), p, F.lit('\n,"length":'), length, F.lit("}")))
    pair = F.when(~F.contains(p, F.lit("]")) | member.isNotNull(), pair)

    def only(v: Column) -> Column:
        whole = F.try_variant_get(v, "$[1]", "int").eqNullSafe(F.length(p)) & F.variant_get(v, "$[2]", "variant").isNull()
        return F.when(whole, F.variant_get(v, "$[0]", "variant"))

    return F.transform(F.array(pair), only)[0]


def plain_payload(payload: str | Column = "payload") -> Column:
    """All fields, typed as in the snapshot, of a payload that is valid at first sight; NULL for any other.

    NULL doesn't mean invalid: 30.0 is a valid age, but no plain one.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    fields = ", ".join(f"{name}: {_SNAPSHOT_TYPES[name][1].simpleString()}" for name, _ in REQUEST_FIELDS)
    # With text after its end a payload isn't followed by the empty object alone, unless a bracket ends the array.
    alone = ~F.contains(p, F.lit("]"))
    read = F.from_json(
        F.concat(F.lit('{"payloads":['), p, F.lit("\n,{}]}")),
        f"payloads array<struct<{fields}>>, broken string",
        {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )

    def valid(r: Column) -> Column:
        first = r["payloads"][0]
        good = r["broken"].isNull() & (F.size(r["payloads"]) == 2)
        for name, kind in REQUEST_FIELDS:
            good = good & _plainly_valid(first[name], name, kind)
        return F.when(good, first)

    signed_zero = F.contains(p, F.lit("-0"))  # a VARIANT drops the sign of -0.0
    return F.when(alone & ~signed_zero, F.transform(F.array(read), valid)[0])


def _plainly_valid(value: Column, name: str, kind: str) -> Column:
    if kind in ("integer", "number"):
        lo, hi = REQUEST_RANGES.get(name, (0, None))
        return value >= lo if hi is None else value.between(lo, hi)
    if kind == "boolean":
        return value.isNotNull()
    if name == "gender":
        return F.lower(value).isin(*GENDERS)
    # other JSON values read as text start otherwise, or are one of these words
    return F.lower(F.substring(value, 1, 1)).between("a", "z") & ~value.isin("true", "false")


def with_parsed_payload(df: DataFrame, payload: str = "payload", out: str = PARSED) -> DataFrame:
    """Add the parsed payload as its own column, so each row's JSON is parsed once.

    The column has the fields ``plain`` (see :func:`plain_payload`) and, only where that is NULL,
    ``other``, the VARIANT.  The checks below read it many times, partly inside conditional
    branches where Catalyst would not share a repeated parse.  The column comes out of
    an array of one element, because a filter on it would otherwise move below
    the parse and repeat it.
    """
    df.sparkSession.conf.set(REPEATED_KEYS, "true")
    plain = F.col("_plain")
    other = F.when(plain.isNull(), parsed_payload(payload)).alias("other")
    parsed = F.explode(F.array(F.struct(plain.alias("plain"), other))).alias(out)
    return df.withColumn("_plain", plain_payload(payload)).select(*df.columns, parsed)


def _parsed(v: str | Column) -> Column:
    return F.col(v) if isinstance(v, str) else v


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _kind_ok(raw: Column, json_type: Column, number: Column, kind: str) -> Column:
    if kind == "integer":
        # 30, 30.0 and 3e1 are integral; beyond 64 bits no column could hold the value.
        integral = json_type.rlike(r"^DECIMAL\(\d+,0\)$") | (json_type.isin("DOUBLE", "FLOAT") & (number == F.floor(number)))
        return (json_type == "BIGINT") | (integral & F.try_variant_get(raw, "$", "bigint").isNotNull())
    if kind == "number":
        return json_type.isin("BIGINT", "DOUBLE", "FLOAT") | json_type.startswith("DECIMAL")
    if kind == "boolean":
        return json_type == "BOOLEAN"
    return json_type == "STRING"


def _in_domain(v: Column, number: Column, name: str, kind: str) -> Column | None:
    if kind in ("integer", "number"):
        lo, hi = REQUEST_RANGES.get(name, (0, None))
        ok = number >= F.lit(float(lo))
        if hi is not None:
            ok = ok & (number <= F.lit(float(hi)))
        return ok
    if name == "gender":
        return F.lower(F.try_variant_get(v, f"$.{name}", "string")).isin(*GENDERS)
    return None


def request_reasons(parsed: str | Column = PARSED) -> Column:
    """Validation failures of one parsed payload, as an array of strings in field order.

    ``malformed`` alone when the payload is not one JSON object; otherwise per
    field at most one of ``missing:F`` (absent or null), ``type:F`` (wrong JSON
    type) or ``range:F`` (outside its domain).  Empty means valid.

    The VARIANT is bound once as a lambda variable: a filter on the result
    may be pushed below the projection that parsed it, and without the
    binding every field check would parse the JSON again.
    """
    v = _parsed(parsed)
    return F.when(v["plain"].isNotNull(), F.array().cast("array<string>")).otherwise(F.transform(F.array(v["other"]), _reasons_of)[0])


def _reason_of(v: Column, name: str, kind: str) -> Column:
    """Why one field fails, or NULL.  Its JSON type and number are read once and bound for all checks."""
    raw = _field(v, name)
    number = F.try_variant_get(v, f"$.{name}", "double") if kind in ("integer", "number") else F.lit(None).cast("double")

    def judged(read: Column) -> Column:
        json_type, x = read["json_type"], read["number"]
        missing = json_type.isNull() | (json_type == "VOID")
        reason = F.when(missing, F.lit(f"missing:{name}")).when(~_kind_ok(raw, json_type, x, kind), F.lit(f"type:{name}"))
        domain = _in_domain(v, x, name, kind)
        return reason if domain is None else reason.when(~F.coalesce(domain, F.lit(False)), F.lit(f"range:{name}"))

    return F.transform(F.array(F.struct(F.schema_of_variant(raw).alias("json_type"), number.alias("number"))), judged)[0]


def _reasons_of(v: Column) -> Column:
    # Only an object has fields, so a payload without any failure is one.
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    failures = F.array_compact(F.array(*[_reason_of(v, name, kind) for name, kind in REQUEST_FIELDS]))
    return F.transform(F.array(failures), lambda r: F.when((F.size(r) == 0) | is_object, r).otherwise(F.array(F.lit("malformed"))))[0]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Every request row with its failure reasons and a ``valid`` flag."""
    return (
        with_parsed_payload(requests.select("request_id", "received_at", "payload"))
        .select("request_id", "received_at", request_reasons(PARSED).alias("reasons"))
        .withColumn("valid", F.size("reasons") == 0)
    )


def payload_to_customer_columns(parsed: str | Column = PARSED) -> list[Column]:
    """The 14 parsed payload fields as typed snapshot columns (values unchanged, gender keeps its case)."""
    v = _parsed(parsed)
    cols = []
    for name, _ in REQUEST_FIELDS:
        col_name, dtype = _SNAPSHOT_TYPES[name]
        cols.append(F.coalesce(v["plain"][name], F.try_variant_get(v["other"], f"$.{name}", dtype.simpleString())).alias(col_name))
    return cols
