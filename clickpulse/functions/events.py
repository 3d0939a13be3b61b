"""The event schema and its strict validation.

An event is one JSON object with eight known fields.  ``user_id``,
``event_type`` and ``timestamp`` must be JSON strings (empty allowed);
``session_id``, ``page_url``, ``device`` and ``ip_address`` must be strings,
null or absent; ``metadata`` must be an object, null or absent.  Unknown
fields are ignored.  Nothing is coerced: ``7`` is not ``"7"``.  A repeated
field name makes the whole value invalid.

Validation works on Spark's VARIANT type: ``try_parse_json`` keeps the JSON
type of every value (``from_json`` would silently turn ``7`` into ``"7"``)
and rejects repeated keys, and ``schema_of_variant`` names each field's type.
Everything stays in JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eight event fields, in wire order.
REQUIRED_FIELDS = ("user_id", "event_type", "timestamp")
OPTIONAL_TEXT_FIELDS = ("session_id", "page_url", "device", "ip_address")
EVENT_FIELDS = REQUIRED_FIELDS + OPTIONAL_TEXT_FIELDS + ("metadata",)

_PREFIX = "_evchk_"


def _kind(v: Column, field: str) -> Column:
    """JSON type name of ``field`` in object ``v``: 'STRING', 'VOID' for a
    JSON null, 'OBJECT<...>', 'BIGINT', ...; SQL null when absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def _field_fault(field: str, kind: Column) -> tuple[Column, Column]:
    """(is_fault, reason) for one field given its JSON type name."""
    if field in REQUIRED_FIELDS:
        bad = kind.isNull() | (kind != "STRING")
        reason = (
            F.when(kind.isNull(), F.lit(f"{field} is missing"))
            .when(kind == "VOID", F.lit(f"{field} is null"))
            .otherwise(F.concat(F.lit(f"{field} is not a string but "), kind))
        )
    elif field == "metadata":
        bad = kind.isNotNull() & (kind != "VOID") & ~kind.startswith("OBJECT")
        reason = F.concat(F.lit("metadata is not an object or null but "), kind)
    else:
        bad = kind.isNotNull() & ~kind.isin("STRING", "VOID")
        reason = F.concat(F.lit(f"{field} is not a string or null but "), kind)
    return bad, reason


def event_check(df: DataFrame, variant_col: str, pre_reason: Column | None = None) -> DataFrame:
    """Validate the parsed JSON value in ``variant_col`` as one event.

    Adds ``is_valid`` and ``reason`` (null when valid; ``pre_reason`` is a
    fault already found before parsing, such as bad UTF-8 or unparsable text)
    and the decoded eight fields: strings unchanged, ``metadata`` as JSON
    text, absent or JSON-null fields as SQL null.  Decoded fields are null
    for invalid rows.
    """
    v = F.col(variant_col)
    kinds = {f: _kind(v, f) for f in EVENT_FIELDS}
    df = df.select("*", *[kinds[f].alias(_PREFIX + f) for f in EVENT_FIELDS])
    faults = [(f, *_field_fault(f, F.col(_PREFIX + f))) for f in EVENT_FIELDS]

    reason = F.when(v.isNull(), F.lit("not valid JSON: malformed, cut off or a repeated field name"))
    if pre_reason is not None:
        reason = F.when(pre_reason.isNotNull(), pre_reason).when(
            v.isNull(), F.lit("not valid JSON: malformed, cut off or a repeated field name")
        )
    reason = reason.when(
        ~F.schema_of_variant(v).startswith("OBJECT"),
        F.concat(F.lit("not a JSON object but "), F.schema_of_variant(v)),
    )
    for _, bad, why in faults:
        reason = reason.when(bad, why)

    valid = v.isNotNull()
    if pre_reason is not None:
        valid = valid & pre_reason.isNull()
    for f in REQUIRED_FIELDS:
        valid = valid & (F.col(_PREFIX + f) == "STRING")
    for f, bad, _ in faults:
        if f not in REQUIRED_FIELDS:
            valid = valid & ~bad

    decoded = [
        F.when(F.col("is_valid"), F.variant_get(v, f"$.{f}", "string")).alias(f)
        for f in REQUIRED_FIELDS + OPTIONAL_TEXT_FIELDS
    ]
    meta_kind = F.col(_PREFIX + "metadata")
    decoded.append(
        F.when(F.col("is_valid") & meta_kind.startswith("OBJECT"), F.to_json(F.variant_get(v, "$.metadata", "variant"))).alias(
            "metadata"
        )
    )
    out = df.withColumn("is_valid", F.coalesce(valid, F.lit(False))).withColumn(
        "reason", F.when(~F.col("is_valid"), reason)
    )
    out = out.select("*", *decoded)
    return out.drop(*[_PREFIX + f for f in EVENT_FIELDS])


def parse_json_text(text) -> tuple[Column, Column]:
    """Parse text that must hold exactly one JSON value.

    Returns (variant, fault): the variant is null when the text is no such
    value, and fault names text after the value.  The variant parser stops
    after the first value, so the text is parsed as the first of two array
    elements; the second, a digest of the text, is found only if nothing but
    one value stands before it.
    """
    text = F.col(text) if isinstance(text, str) else text
    digest = F.sha2(text, 256)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    single = F.coalesce(F.try_variant_get(pair, "$[1]", "string") == digest, F.lit(False))
    fault = F.when(~single & F.try_parse_json(text).isNotNull(), F.lit("text after the JSON value"))
    return F.when(single, F.variant_get(pair, "$[0]", "variant")), fault


def evaluated_once(df: DataFrame) -> DataFrame:
    """Return ``df`` with its columns produced by a one-row generator.

    Callers filter on ``is_valid`` or ``reason``.  Catalyst would push such
    a filter below the validation projections and inline the whole check
    into the filter condition, parsing each value about ten times; a filter
    cannot be pushed below a generator's output, so the check runs once
    per row.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def check_event_text(df: DataFrame, text_col: str) -> DataFrame:
    """Validate JSON text in ``text_col`` as one event (see ``event_check``)."""
    v, fault = parse_json_text(text_col)
    df = df.withColumn(_PREFIX + "v", v).withColumn(_PREFIX + "pre", fault)
    out = event_check(df, _PREFIX + "v", F.col(_PREFIX + "pre"))
    return evaluated_once(out.drop(_PREFIX + "v", _PREFIX + "pre"))


def check_event_bytes(df: DataFrame, value_col: str) -> DataFrame:
    """Validate a binary message value: UTF-8 text of one JSON event."""
    raw = F.col(value_col)
    utf8_ok = F.is_valid_utf8(raw)
    text = F.when(utf8_ok, raw.cast("string"))
    v, fault = parse_json_text(text)
    pre = F.when(raw.isNull(), F.lit("value is missing")).when(~utf8_ok, F.lit("value is not valid UTF-8")).otherwise(fault)
    df = df.withColumn(_PREFIX + "v", v).withColumn(_PREFIX + "pre", pre)
    out = event_check(df, _PREFIX + "v", F.col(_PREFIX + "pre"))
    return evaluated_once(out.drop(_PREFIX + "v", _PREFIX + "pre"))


def is_valid_event(v: Column) -> Column:
    """True when variant ``v`` is a valid event object; usable inside
    higher-order functions (``forall`` over the elements of a batch)."""
    ok = F.lit(True)
    for f in EVENT_FIELDS:
        bad, _ = _field_fault(f, _kind(v, f))
        ok = ok & ~bad
    return v.isNotNull() & F.coalesce(ok, F.lit(False))


def encode_event(v: Column) -> Column:
    """Message text of a valid event variant: exactly the eight fields, with
    explicit nulls, string values unchanged and ``metadata`` nested."""
    fields = [F.variant_get(v, f"$.{f}", "string").alias(f) for f in REQUIRED_FIELDS + OPTIONAL_TEXT_FIELDS]
    fields.append(F.variant_get(v, "$.metadata", "variant").alias("metadata"))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
