"""The event feed: parsing raw deliveries against the event schema.

Each body is parsed once into a VARIANT and every field's JSON type is checked with
``schema_of_variant``, all on the JVM side. A delivery is valid when its body is one JSON
object whose present, non-null fields have the schema's types; other fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of an event and their types.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_id", T.StringType()),
    ("event_type", T.StringType()),
    ("event_timestamp", T.StringType()),
    ("uf_sigla", T.StringType()),
    ("ano", T.LongType()),
    ("taxa_alfabetizacao", T.DoubleType()),
    ("meta_pactuada", T.DoubleType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# White space JSON allows around a value: space, tab, line feed and carriage return.
JSON_WHITESPACE = " \t\n\r"

# Schema of the raw feed.
FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("arrival_ts", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])


def _field_type(v: Column, name: str) -> Column:
    """The JSON type of one field as ``schema_of_variant`` names it; null when absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _type_ok(kind: Column, data_type: T.DataType) -> Column:
    """Whether a field's JSON type fits the schema type; absent and JSON null always fit."""
    if isinstance(data_type, T.StringType):
        allowed = kind.isin("STRING", "VOID")
    elif isinstance(data_type, T.LongType):
        allowed = kind.isin("BIGINT", "VOID")
    else:
        allowed = kind.isin("BIGINT", "DOUBLE", "FLOAT", "VOID") | kind.startswith("DECIMAL")
    return kind.isNull() | allowed


def with_object(feed: DataFrame, name: str, body_col: str = "body") -> DataFrame:
    """The feed with ``name``, the body as a VARIANT if it is one whole JSON object, else null. Blanks around the
    object are allowed."""
    body = F.col(body_col)
    trimmed = F.btrim(body, F.lit(JSON_WHITESPACE))
    # The body is parsed as the first of two elements. The second is a mark that no body can foresee,
    # so it is in its place only if the body is exactly one value.
    mark = F.xxhash64(body).cast("string")
    pair = F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]'))
    with_pair = feed.withColumn("__pair", F.try_parse_json(pair))
    whole = F.try_variant_get("__pair", "$[1]", "string") == mark
    an_object = whole & trimmed.startswith("{") & trimmed.endswith("}")
    return with_pair.withColumn(name, F.when(an_object, F.variant_get("__pair", "$[0]", "variant"))).drop("__pair")


# The JSON type of a VARIANT, by how the name of its own type begins.
JSON_TYPES = {
    "STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array",
    "BIGINT": "number", "DOUBLE": "number", "FLOAT": "number", "DECIMAL": "number",
}


def field_types(feed: DataFrame) -> DataFrame:
    """Per field name (``campo``) and JSON type (``tipo``): the type that the event schema expects, deliveries, and first
    and last arrival, over all bodies that are one JSON object.

    A schema field that an object lacks has the type ``missing``. Of a name repeated in one object the last value
    counts. An object that repeats a name inside a nested object can't be read and is left out."""
    mark = F.xxhash64("body").cast("string")
    # As in with_object, a second element shows that the body is one value. Maps, unlike a VARIANT, keep repeated names.
    pair = F.from_json(
        F.concat(F.lit("["), F.col("body"), F.lit(',{"'), mark, F.lit('":0}]')), "array<map<string, variant>>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    parsed = feed.select("arrival_ts", mark.alias("mark"), pair.alias("pair"))
    whole = parsed.filter((F.size("pair") == 2) & (F.map_keys(F.get("pair", F.lit(1))) == F.array("mark")))
    objects = whole.select("arrival_ts", F.map_entries(F.get("pair", F.lit(0))).alias("entries")).filter("entries is not null")
    names = F.array_distinct(F.transform("entries", lambda e: e["key"]))
    last = lambda name: F.element_at(F.filter("entries", lambda e: e["key"] == name), -1)["value"]
    present = F.transform(names, lambda name: F.struct(name.alias("campo"), F.schema_of_variant(last(name)).alias("kind")))
    lacking = F.transform(
        F.array_except(F.array(*map(F.lit, EVENT_COLUMNS)), names), lambda name: F.struct(name.alias("campo"), F.lit("missing").alias("kind"))
    )
    fields = objects.select("arrival_ts", F.inline(F.concat(present, lacking)))
    kind = F.coalesce(*[F.when(F.col("kind").startswith(k), v) for k, v in JSON_TYPES.items()], F.col("kind"))
    numbers = [name for name, data_type in EVENT_FIELDS if not isinstance(data_type, T.StringType)]
    expected = F.when(F.col("campo").isin(numbers), "number").when(F.col("campo").isin(EVENT_COLUMNS), "string")
    return fields.groupBy("campo", kind.alias("tipo")).agg(
        F.count(F.lit(1)).alias("entregas"), F.min("arrival_ts").alias("primeira_chegada"), F.max("arrival_ts").alias("ultima_chegada")
    ).select("campo", "tipo", expected.alias("esperado"), "entregas", "primeira_chegada", "ultima_chegada")


def parse_events(feed: DataFrame, body_col: str = "body") -> DataFrame:
    """The feed with ``valid`` and the seven event fields added; invalid rows carry null
    fields. Fields keep their JSON values: no trimming and no change of case.

    The body is parsed once into a VARIANT column. The flag and the fields are emitted by a
    generator (``inline`` of a one-element array), which the optimizer does not push filters
    through, so later filters on the fields never re-parse the body.
    """
    with_v = with_object(feed, "__v", body_col)
    v = F.col("__v")
    valid = v.isNotNull()
    for name, data_type in EVENT_FIELDS:
        valid = valid & _type_ok(_field_type(v, name), data_type)
    with_valid = with_v.withColumn("__valid", F.coalesce(valid, F.lit(False)))
    ok = F.col("__valid")
    fields = [
        F.when(ok, F.variant_get(v, f"$.{name}", data_type.simpleString())).alias(name)
        for name, data_type in EVENT_FIELDS
    ]
    parsed = F.struct(ok.alias("valid"), *fields)
    return with_valid.select(*[F.col(c) for c in feed.columns], F.inline(F.array(parsed)))


def validate_events(feed: DataFrame) -> DataFrame:
    """One row per delivery: seq, arrival_ts, valid and the seven fields."""
    return parse_events(feed).select("seq", "arrival_ts", "valid", *EVENT_COLUMNS)


def valid_events(feed: DataFrame) -> DataFrame:
    """Valid deliveries only, with seq, arrival_ts and the seven fields."""
    return parse_events(feed).filter(F.col("valid")).select("seq", "arrival_ts", *EVENT_COLUMNS)


def quarantined_events(feed: DataFrame) -> DataFrame:
    """Invalid deliveries with seq, arrival_ts and the raw body, for inspection."""
    return parse_events(feed).filter(~F.col("valid")).select("seq", "arrival_ts", "body")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
