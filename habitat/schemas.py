"""Column names and Spark schemas of the record layouts the jobs handle."""

from __future__ import annotations

from pyspark.sql import types as T

# Current planet record, in the order the ingest service declares it.
PLANET_FIELDS: tuple[str, ...] = (
    "Name",
    "Num_Moons",
    "Minerals",
    "Gravity",
    "Sunlight_Hours",
    "Temperature",
    "Rotation_Time",
    "Water_Presence",
    "Colonisable",
)
INT_FIELDS: tuple[str, ...] = ("Num_Moons", "Minerals", "Water_Presence", "Colonisable")
FLOAT_FIELDS: tuple[str, ...] = ("Gravity", "Sunlight_Hours", "Temperature", "Rotation_Time")
# Measurements, without the name and the two flags.
MEASURES: tuple[str, ...] = (
    "Num_Moons",
    "Minerals",
    "Gravity",
    "Sunlight_Hours",
    "Temperature",
    "Rotation_Time",
)
# Raw model inputs: every planet field except the name and the label.
RAW_FEATURES: tuple[str, ...] = MEASURES + ("Water_Presence",)

PLANET_SCHEMA = T.StructType(
    [T.StructField("Name", T.StringType())]
    + [
        T.StructField(f, T.IntegerType() if f in INT_FIELDS else T.DoubleType())
        for f in PLANET_FIELDS[1:]
    ]
)

# Envelope of a message topic (the layout a Kafka source produces).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Legacy discovery layout with French labels.
LEGACY_STRING_FIELDS: tuple[str, ...] = (
    "id",
    "nom",
    "decouvreur",
    "date_decouverte",
    "type",
    "statut",
    "atmosphere",
    "presence_eau",
    "timestamp_reception",
)
LEGACY_DOUBLE_FIELDS: tuple[str, ...] = (
    "masse",
    "rayon",
    "distance",
    "temperature_moyenne",
    "periode_orbitale",
)
LEGACY_INT_FIELDS: tuple[str, ...] = ("nombre_satellites",)
LEGACY_FIELDS: tuple[str, ...] = (
    "id",
    "nom",
    "decouvreur",
    "date_decouverte",
    "masse",
    "rayon",
    "distance",
    "type",
    "statut",
    "atmosphere",
    "temperature_moyenne",
    "periode_orbitale",
    "nombre_satellites",
    "presence_eau",
    "timestamp_reception",
)

# Survey (demo) layout.
SURVEY_MEASURES: tuple[str, ...] = ("masse", "rayon", "distance", "temperature")

TOPIC_SINGLE = "planet_discoveries"
TOPIC_BULK = "dataset_planets"
