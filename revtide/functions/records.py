"""JSON records and documents.

Records polled from the application and documents pushed by replicas are
JSON text. They are parsed once into a variant; member types decide
validity, and member edits go through ``map<string, variant>`` so that every
other member keeps its JSON value (null members included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
# Accepted text form of a change time: date, 'T' or a space, hh:mm:ss, an
# optional fraction of 1 to 6 digits, and an optional 'Z' or +hh:mm / -hh:mm.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(text) -> Column:
    """Variant of a JSON text; null when it is not valid JSON."""
    return F.try_parse_json(_c(text))


def with_parsed(df, text: str, name: str = "_v"):
    """Add ``name``: the variant of JSON column ``text``, parsed once per row.

    The parse sits in a generator over a one-element array. Filters on
    columns derived from it are then not pushed below the parse, where each
    reference would be rewritten into another parse of the same text.
    """
    return df.select("*", F.explode(F.array(F.try_parse_json(F.col(text)))).alias(name))


def with_columns_once(df, **exprs: Column):
    """Add columns computed once per row, behind a generator (see
    ``with_parsed``), for expressions that later steps reference often."""
    packed = F.struct(*[e.alias(k) for k, e in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))


def is_object(text, parsed) -> Column:
    """True when the text is a JSON object."""
    return _c(parsed).isNotNull() & _c(text).rlike(r"^\s*\{")


def member(parsed, name: str) -> Column:
    """A member as a variant: SQL null when absent, variant null for JSON null."""
    return F.variant_get(_c(parsed), f"$.{name}", "variant")


def json_type(value) -> Column:
    """JSON type name of a variant: string, number, boolean, null, object or
    array; SQL null when the value is absent."""
    return type_name(F.schema_of_variant(_c(value)))


def type_name(t) -> Column:
    """JSON type name from a variant schema string (see ``json_type``)."""
    t = _c(t)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", "string")
        .when(t.rlike(_NUMBER_TYPES), "number")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("other")
    )


def string_member(parsed, name: str) -> Column:
    """A member's value when it is a JSON string, else null."""
    v = member(parsed, name)
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def epoch_to_timestamp(value) -> Column:
    """Epoch seconds (a JSON number, fractions allowed) rounded to the
    microsecond; null when out of range."""
    secs = F.try_variant_get(_c(value), "$", "decimal(38,6)")
    micros = F.try_multiply(secs, F.lit(1000000)).try_cast("bigint")
    return F.timestamp_micros(micros)


def text_to_timestamp(text, formats: tuple[str, ...] = ()) -> Column:
    """ISO-8601 date-time text to a UTC instant; zoneless text is UTC.

    Text outside the accepted form, impossible dates and numeric text give
    null, unless it matches one of the extra datetime patterns in
    ``formats`` (tried in order). The session time zone must be UTC (see
    ``revtide.session``).
    """
    t = _c(text)
    iso = F.when(t.rlike(TIME_TEXT_PATTERN), t.try_cast("timestamp"))
    if not formats:
        return iso
    return F.coalesce(iso, *[F.try_to_timestamp(t, F.lit(f)) for f in formats])


def as_member_map(text) -> Column:
    """A JSON object text as map<string, variant>; null when not an object."""
    return F.try_parse_json(_c(text)).try_cast("map<string,variant>")


def without_members(members: Column, names=(), prefix: str | None = None) -> Column:
    """Drop members by name, or all members whose name starts with ``prefix``."""

    def keep(k, v):
        cond = F.lit(True)
        if names:
            cond = cond & ~k.isin(*names)
        if prefix is not None:
            cond = cond & ~k.startswith(prefix)
        return cond

    return F.map_filter(members, keep)


def with_members(members: Column, **values: Column) -> Column:
    """Set string members, replacing existing ones; null values are omitted."""
    entries = F.array(
        *[F.struct(F.lit(k).alias("k"), _c(v).cast("variant").alias("v")) for k, v in values.items()]
    )
    new = F.map_from_entries(F.filter(entries, lambda e: e["v"].isNotNull()))
    base = F.coalesce(members, F.create_map().cast("map<string,variant>"))
    return F.map_concat(F.map_filter(base, lambda k, v: ~k.isin(*values.keys())), new)


def to_json_text(members: Column) -> Column:
    """JSON object text of a member map (null members kept)."""
    return F.to_json(members)
