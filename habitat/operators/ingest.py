"""Ingest: decode message payloads, validate records against the ingest rules,
normalise accepted records, cast bulk CSV text, and encode records for publishing.

Every step is a projection or filter over the message envelope, so it runs
per partition with no shuffle and serves batch reads and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitat.functions.payload import (
    Field,
    canonical_pattern,
    expand_fields,
    is_object,
    parse_payload,
    payload_text,
    text_to_double_sql,
    text_to_int_sql,
)
from habitat.functions.text import strip_unicode
from habitat.schemas import (
    FLOAT_FIELDS,
    INT_FIELDS,
    LEGACY_DOUBLE_FIELDS,
    LEGACY_FIELDS,
    LEGACY_INT_FIELDS,
    PLANET_FIELDS,
    TOPIC_BULK,
)

ENVELOPE_KEYS = ("topic", "partition", "offset")
LINE_KEYS = ("file_name", "line_no")
# JSON type each payload key normally carries, per layout.
CURRENT_TYPES = {
    **{f: ("int" if f in INT_FIELDS else "double" if f in FLOAT_FIELDS else "string")
       for f in PLANET_FIELDS},
    "timestamp_reception": "string",
    "source": "string",
}
# The layout producers write: every key in this order with its JSON type
# ('string?' may be null); bulk rows add the optional source tag.
CURRENT_LAYOUT = (
    [("Name", "string", False)]
    + [(f, "int" if f in INT_FIELDS else "double", False) for f in PLANET_FIELDS[1:]]
    + [("timestamp_reception", "string?", False), ("source", "string", True)]
)
CURRENT_CANONICAL = canonical_pattern(CURRENT_LAYOUT)
LEGACY_TYPES = {
    f: ("double" if f in LEGACY_DOUBLE_FIELDS else "int" if f in LEGACY_INT_FIELDS else "string")
    for f in LEGACY_FIELDS
}
NAME_MAX_CHARS = 100
MALFORMED = "malformed"


def _parsed(envelopes: DataFrame) -> DataFrame:
    """Envelope plus payload text, a canonical-layout flag, the variant (only
    for payloads outside the canonical layout) and an is-object flag.

    Most messages follow the producers' layout exactly; one anchored regex
    proves that, and those rows skip the variant parse altogether."""
    text = F.col("_text")
    return (
        envelopes.withColumn("_text", payload_text(F.col("value")))
        .withColumn("_clean", F.coalesce(text.rlike(CURRENT_CANONICAL), F.lit(False)))
        .withColumn("_v", F.when(~F.col("_clean"), parse_payload(text)))
        .withColumn("_obj", F.col("_clean") | is_object(text, F.col("_v")))
    )


def _e(sql: str, name: str) -> Column:
    return F.expr(sql).alias(name)


def bind_columns(df: DataFrame) -> DataFrame:
    """Evaluate every column of ``df`` once per row.

    The decoders build deep expressions whose parts are reused many times.
    Without this step, a later filter on a decoded column is pushed below the
    projections with those parts inlined at every use, multiplying the work.
    A one-element ``inline`` is a generator that filters cannot cross, so each
    value is computed once and the filter applies to the result."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def decode_messages(envelopes: DataFrame) -> DataFrame:
    """Decode every payload into the current record layout.

    Values are taken only from the JSON type each column admits; payloads that
    are not JSON objects decode to a row of nulls, so no message is lost.
    """
    keys = PLANET_FIELDS + ("timestamp_reception", "source")
    p = expand_fields(_parsed(envelopes), "_v", "_text", CURRENT_TYPES, "_clean", CURRENT_LAYOUT)
    cols: list[Column] = [F.col(c) for c in ENVELOPE_KEYS]
    cols.append(F.col("timestamp").alias("kafka_timestamp"))
    for name in keys:
        f = Field(name)
        if name in INT_FIELDS:
            value = f.int32_literal()
        elif name in FLOAT_FIELDS:
            value = f.number()
        else:
            value = f.string()
        cols.append(_e(f"CASE WHEN _obj THEN {value} END", name))
    return bind_columns(p.select(cols))


def may_be_legacy(value: Column) -> Column:
    """Whether a payload can have a ``nom`` key, plain or with escaped letters.  A text
    search, so that all other payloads need no parsing in the legacy layout."""
    text = payload_text(value)
    return F.coalesce(text.contains("nom") | text.contains("\\u"), F.lit(False))


def decode_legacy_messages(envelopes: DataFrame) -> DataFrame:
    """Decode payloads in the legacy discovery layout (objects with a ``nom`` key)."""
    p = _parsed(envelopes.where(may_be_legacy(F.col("value")))).where(F.col("_obj") & F.expr("variant_get(_v, '$.nom') IS NOT NULL"))
    p = expand_fields(p, "_v", "_text", LEGACY_TYPES)
    cols: list[Column] = [F.col(c) for c in ENVELOPE_KEYS]
    cols.append(F.col("timestamp").alias("kafka_timestamp"))
    for name in LEGACY_FIELDS:
        f = Field(name)
        if name in LEGACY_DOUBLE_FIELDS:
            value = f.number()
        elif name in LEGACY_INT_FIELDS:
            value = f.int32_literal()
        else:
            value = f.string()
        cols.append(_e(value, name))
    return bind_columns(p.select(cols))


def _recognised(envelopes: DataFrame) -> DataFrame:
    return _parsed(envelopes).where(
        F.col("_clean") | (F.col("_obj") & F.expr("variant_get(_v, '$.Name') IS NOT NULL")))


def recognised_messages(envelopes: DataFrame) -> DataFrame:
    """Messages a monitor recognises as planet records: JSON objects with a
    ``Name`` key (any value, null included).  The payload text is kept as is."""
    return _recognised(envelopes).select(*ENVELOPE_KEYS, F.col("_text").alias("payload"))


def recognised_records(envelopes: DataFrame) -> DataFrame:
    """Recognised messages decoded into the current record layout."""
    return decode_messages(_recognised(envelopes).drop("_text", "_clean", "_v", "_obj"))


def range_reasons(values: dict[str, Column], name: Column | None = None) -> list[Column]:
    """``range:FIELD`` / ``blank:Name`` reasons for typed values that break the
    ingest rules.  A null value adds nothing here (it is reported elsewhere).
    NaN fails every range; Temperature is unbounded."""
    def bad(test: Column, reason: str) -> Column:
        return F.when(test, F.lit(reason))

    def nan(c: Column) -> Column:
        return F.isnan(c)

    out: list[Column] = []
    if name is not None:
        out.append(bad(F.length(name) > NAME_MAX_CHARS, "range:Name"))
        out.append(bad(strip_unicode(name) == "", "blank:Name"))
    g, s, r = values["Gravity"], values["Sunlight_Hours"], values["Rotation_Time"]
    out += [
        bad(values["Num_Moons"] < 0, "range:Num_Moons"),
        bad(values["Minerals"] < 0, "range:Minerals"),
        bad(nan(g) | (g <= 0), "range:Gravity"),
        bad(nan(s) | (s < 0) | (s > 24), "range:Sunlight_Hours"),
        bad(nan(r) | (r <= 0), "range:Rotation_Time"),
        bad(~values["Water_Presence"].isin(0, 1), "range:Water_Presence"),
        bad(~values["Colonisable"].isin(0, 1), "range:Colonisable"),
    ]
    return out


def _reason_array(reasons: list[Column]) -> Column:
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons))))


def inspect_messages(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate each message and keep the coerced record next to its verdict.

    Output: envelope keys, ``kafka_timestamp``, ``accepted``, ``reasons`` (sorted,
    distinct) and the nine fields coerced as validation allows (null where the
    field was rejected), plus the payload's ``timestamp_reception`` text and the
    columns named in ``keep``.
    """
    types = {k: CURRENT_TYPES[k] for k in PLANET_FIELDS + ("timestamp_reception",)}
    p = expand_fields(_parsed(envelopes), "_v", "_text", types, "_clean", CURRENT_LAYOUT)
    name = Field("Name")
    typed = p.select(
        *ENVELOPE_KEYS, *keep, "timestamp", "_obj",
        _e(name.string(), "Name"),
        _e(f"{name.missing}", "_m_Name"),
        _e(f"NOT {name.missing} AND NOT {name.is_string}", "_t_Name"),
        *[_e(Field(f).lenient_int() if f in INT_FIELDS else Field(f).lenient_double(), f)
          for f in PLANET_FIELDS[1:]],
        *[_e(Field(f).missing, f"_m_{f}") for f in PLANET_FIELDS[1:]],
        _e(Field("timestamp_reception").string(), "timestamp_reception"),
    )
    reasons: list[Column] = []
    for f in PLANET_FIELDS:
        reasons.append(F.when(F.col(f"_m_{f}"), F.lit(f"missing:{f}")))
        wrong = F.col("_t_Name") if f == "Name" else (~F.col(f"_m_{f}") & F.col(f).isNull())
        reasons.append(F.when(wrong, F.lit(f"type:{f}")))
    reasons += range_reasons({f: F.col(f) for f in PLANET_FIELDS[1:]}, F.col("Name"))
    all_reasons = F.when(F.col("_obj"), _reason_array(reasons)).otherwise(
        F.array(F.lit(MALFORMED)))
    out = typed.select(
        *ENVELOPE_KEYS, *keep,
        F.col("timestamp").alias("kafka_timestamp"),
        all_reasons.alias("reasons"),
        *[F.when(F.col("_obj"), F.col(f)).alias(f) for f in PLANET_FIELDS],
        F.when(F.col("_obj"), F.col("timestamp_reception")).alias("timestamp_reception"),
    )
    return bind_columns(out.withColumn("accepted", F.size("reasons") == 0))


def validate_records(envelopes: DataFrame) -> DataFrame:
    """One verdict per message: ``accepted`` and the reasons for rejection."""
    return inspect_messages(envelopes).select(*ENVELOPE_KEYS, "accepted", "reasons")


def reception_stamp(now: Column | None = None) -> Column:
    """ISO-8601 reception time set by the job (UTC session clock by default)."""
    clock = F.current_timestamp() if now is None else now
    return F.date_format(clock, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def normalize_inspected(inspected: DataFrame, now: Column | None = None) -> DataFrame:
    """Accepted rows as clean records: stripped name, coerced numbers, the
    reception time filled, and ``source`` set from the topic alone."""
    return inspected.where("accepted").select(
        *ENVELOPE_KEYS,
        "kafka_timestamp",
        strip_unicode(F.col("Name")).alias("Name"),
        *PLANET_FIELDS[1:],
        F.coalesce(F.col("timestamp_reception"), reception_stamp(now)).alias("timestamp_reception"),
        F.when(F.col("topic") == TOPIC_BULK, F.lit("dataset")).alias("source"),
    )


def normalize_records(envelopes: DataFrame, now: Column | None = None) -> DataFrame:
    return normalize_inspected(inspect_messages(envelopes), now)


def rejected_messages(inspected: DataFrame) -> DataFrame:
    """Rejected messages with their reasons, for the quarantine folder."""
    return inspected.where(~F.col("accepted")).select(
        *ENVELOPE_KEYS, "kafka_timestamp", "reasons"
    )


def rejection_reasons(envelopes: DataFrame) -> DataFrame:
    """Messages per (topic, reason) with the reason's share of the topic's messages.

    One pass: every message contributes an empty marker (counting the topic's
    messages) plus one entry per reason, so the payloads are decoded once; the
    share is then taken within each topic's handful of reason rows."""
    verdicts = validate_records(envelopes)
    entries = verdicts.select(
        "topic", F.explode(F.concat(F.array(F.lit("")), F.col("reasons"))).alias("reason"))
    counted = entries.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))
    total = F.max(F.when(F.col("reason") == "", F.col("messages"))).over(Window.partitionBy("topic"))
    return counted.withColumn("share", (F.col("messages") / total).cast("double")).where(
        F.col("reason") != "").select("topic", "reason", "messages", "share")


def topic_counts(envelopes: DataFrame) -> DataFrame:
    """Per topic: readable messages (distinct positions), the sum of partition
    end offsets a broker reports, and the partition count.  Internal topics
    (names starting with two underscores) are skipped."""
    positions = (
        envelopes.where(~F.col("topic").startswith("__"))
        .select("topic", "partition", "offset")
        .distinct()
    )
    per_partition = positions.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("readable"), (F.max("offset") + 1).alias("end_offset")
    )
    return per_partition.groupBy("topic").agg(
        F.sum("readable").cast("bigint").alias("readable_messages"),
        F.sum("end_offset").cast("bigint").alias("end_offset_total"),
        F.count(F.lit(1)).cast("bigint").alias("partitions"),
    )


def latest_record_per_name(records: DataFrame) -> DataFrame:
    """Newest record per exact Name, with the number of rows carrying the name.

    One aggregation: ``max_by`` over a struct ordering key picks the newest row
    (time, then offset, partition, topic), so a hot name is reduced map-side
    instead of being collected into one task.
    """
    order = F.struct("kafka_timestamp", "offset", "partition", "topic")
    payload = F.struct(
        *PLANET_FIELDS[1:], "source", "kafka_timestamp", "topic", "partition", "offset"
    )
    grouped = records.groupBy("Name").agg(
        F.max_by(payload, order).alias("r"), F.count(F.lit(1)).alias("versions")
    )
    return grouped.select("Name", "r.*", "versions")


# ---------------------------------------------------------------- bulk CSV

def csv_typed_read(lines: DataFrame, keep: tuple[str, ...] = LINE_KEYS) -> DataFrame:
    """Cast the CSV text fields the way the bulk loader does.

    Integers accept a sign and digits only; floats accept decimal or exponent
    numbers and nan / inf spellings.  A failed cast nulls that column and clears
    ``cast_ok``; ranges are checked later.  Columns named in ``keep`` stay as they are.
    """
    casts = {
        f: F.expr(text_to_int_sql(f"`{f}`") if f in INT_FIELDS else text_to_double_sql(f"`{f}`"))
        for f in PLANET_FIELDS[1:]
    }
    keys = [c for c in keep if c in lines.columns]
    typed = lines.select(*keys, "Name", *[casts[f].alias(f) for f in PLANET_FIELDS[1:]])
    ok = " AND ".join(f"`{f}` IS NOT NULL" for f in PLANET_FIELDS)
    return typed.withColumn("cast_ok", F.expr(ok))


def csv_verdicts(lines: DataFrame, keep: tuple[str, ...] = LINE_KEYS) -> DataFrame:
    """Typed CSV lines with ``accepted`` and the reasons a line fails."""
    typed = csv_typed_read(lines, keep)
    cast_reasons = [F.when(F.col("Name").isNull(), F.lit("cast:Name"))] + [
        F.when(F.col(f).isNull(), F.lit(f"cast:{f}")) for f in PLANET_FIELDS[1:]
    ]
    rules = range_reasons({f: F.col(f) for f in PLANET_FIELDS[1:]}, F.col("Name"))
    reasons = _reason_array(cast_reasons + rules)
    return bind_columns(typed.withColumn("reasons", reasons).withColumn(
        "accepted", F.size("reasons") == 0
    ))


def csv_loadable(lines: DataFrame) -> DataFrame:
    """CSV lines with their text as written and whether each can be loaded."""
    packed = lines.select(*LINE_KEYS, F.struct(*PLANET_FIELDS).alias("text"), *PLANET_FIELDS)
    return csv_verdicts(packed, (*LINE_KEYS, "text")).select(
        *LINE_KEYS, "text.*", F.col("accepted").alias("loadable"))


def ingest_counts(lines: DataFrame) -> DataFrame:
    """Lines processed, loaded and failed; repeated lines count each time."""
    v = csv_verdicts(lines)
    return v.agg(
        F.count(F.lit(1)).alias("total_processed"),
        F.count_if(F.col("accepted")).alias("success_count"),
        F.count_if(~F.col("accepted")).alias("error_count"),
    )


def accepted_csv_records(lines: DataFrame) -> DataFrame:
    """Loadable CSV lines as typed records with stripped names."""
    v = csv_verdicts(lines).where("accepted")
    return v.withColumn("Name", strip_unicode(F.col("Name")))


def encode_records(records: DataFrame, topic: str = TOPIC_BULK, source: str | None = "dataset") -> DataFrame:
    """Records as keyed JSON messages: key = name bytes, value = JSON object
    with every field present (nulls kept), ready for a Kafka sink."""
    body = F.struct(
        *[F.col(f) for f in PLANET_FIELDS],
        F.lit(None).cast("string").alias("timestamp_reception"),
        F.lit(source).cast("string").alias("source"),
    )
    # The JSON writer quotes numbers that are not finite; the decoder reads them bare.
    numbers = "|".join(f for f in PLANET_FIELDS if f != "Name")
    value = F.regexp_replace(F.to_json(body, {"ignoreNullFields": "false"}),
                             rf'("(?:{numbers})":)"(-?(?:NaN|Infinity))"', "$1$2")
    return records.select(
        F.col("Name").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish_records(lines: DataFrame, topic: str = TOPIC_BULK) -> DataFrame:
    """Loadable CSV lines encoded for the bulk topic."""
    return encode_records(accepted_csv_records(lines), topic)
