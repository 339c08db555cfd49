"""Reference SQL (DuckDB dialect) for legacy-layout decoding and the
per-window and per-type statistics built on it (:mod:`habitat.plans.ingest`)."""

from __future__ import annotations

_STRINGS = ["id", "nom", "decouvreur", "date_decouverte", "type", "statut", "atmosphere",
            "presence_eau", "timestamp_reception"]
_DOUBLES = ["masse", "rayon", "distance", "temperature_moyenne", "periode_orbitale"]
_ORDER = ["id", "nom", "decouvreur", "date_decouverte", "masse", "rayon", "distance", "type", "statut",
          "atmosphere", "temperature_moyenne", "periode_orbitale", "nombre_satellites", "presence_eau",
          "timestamp_reception"]


def _col(c: str) -> str:
    if c in _STRINGS:
        return f"CASE WHEN json_type(t, '$.{c}') = 'VARCHAR' THEN json_extract_string(t, '$.{c}') END AS {c}"
    if c in _DOUBLES:
        return (f"CASE WHEN json_type(t, '$.{c}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
                f"THEN CAST(json_extract(t, '$.{c}') AS DOUBLE) END AS {c}")
    return (f"CASE WHEN json_type(t, '$.{c}') IN ('BIGINT', 'UBIGINT') AND "
            f"CAST(json_extract(t, '$.{c}') AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(json_extract(t, '$.{c}') AS INTEGER) END AS {c}")


_LEGACY = (
    "WITH m AS (SELECT topic, \"partition\", \"offset\", \"timestamp\" AS kafka_timestamp, "
    "decode(value) AS t FROM planet_messages WHERE value IS NOT NULL), "
    "o AS (SELECT * FROM m WHERE json_valid(t) AND json_type(t) = 'OBJECT' "
    "AND json_exists(t, '$.nom')) "
)
DECODE_LEGACY_MESSAGES_SQL = (
    _LEGACY + "SELECT topic, \"partition\", \"offset\", kafka_timestamp, "
    + ", ".join(_col(c) for c in _ORDER) + " FROM o"
)
TUMBLING_WINDOW_STATS_SQL = (
    f"WITH d AS ({DECODE_LEGACY_MESSAGES_SQL}) "
    "SELECT time_bucket(INTERVAL 5 MINUTES, CAST(kafka_timestamp AS TIMESTAMP)) AS window_start, "
    "time_bucket(INTERVAL 5 MINUTES, CAST(kafka_timestamp AS TIMESTAMP)) + INTERVAL 5 MINUTES AS window_end, "
    "type, statut, count(*) AS count, avg(masse) AS avg_masse, avg(rayon) AS avg_rayon, "
    "avg(distance) AS avg_distance, avg(temperature_moyenne) AS avg_temperature FROM d "
    "GROUP BY 1, 2, type, statut"
)
TYPE_MEANS_SQL = (
    f"WITH d AS ({DECODE_LEGACY_MESSAGES_SQL}) "
    "SELECT type, avg(masse) AS avg_masse, avg(rayon) AS avg_rayon, count(*) AS count FROM d GROUP BY type"
)
TOPIC_COUNTS_SQL = (
    "WITH p AS (SELECT DISTINCT topic, \"partition\", \"offset\" FROM planet_messages "
    "WHERE NOT starts_with(topic, '__')), q AS (SELECT topic, \"partition\", count(*) AS readable, "
    "max(\"offset\") + 1 AS end_offset FROM p GROUP BY topic, \"partition\") "
    "SELECT topic, CAST(sum(readable) AS BIGINT) AS readable_messages, "
    "CAST(sum(end_offset) AS BIGINT) AS end_offset_total, CAST(count(*) AS BIGINT) AS partitions "
    "FROM q GROUP BY topic"
)

# White space stripped around CSV fields, in RE2 syntax: ASCII controls 9-13 and
# 28-31, space, NEL, no-break space and the Unicode space separators.
_WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
       r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_INT_FIELDS = ["Num_Moons", "Minerals", "Water_Presence", "Colonisable"]
_FLOAT_FIELDS = ["Gravity", "Sunlight_Hours", "Temperature", "Rotation_Time"]
_CSV_ORDER = ["Num_Moons", "Minerals", "Gravity", "Sunlight_Hours", "Temperature", "Rotation_Time",
              "Water_Presence", "Colonisable"]
_NUMERIC = r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|nan|inf|infinity)"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _cast(c: str) -> str:
    s = _strip(c)
    if c in _INT_FIELDS:
        return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END AS {c}"
    low = f"lower({s})"
    return (f"CASE WHEN NOT regexp_full_match({low}, '{_NUMERIC}') THEN NULL "
            f"WHEN regexp_full_match({low}, '[+-]?nan') THEN CAST('NaN' AS DOUBLE) "
            f"WHEN regexp_full_match({low}, '[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) "
            f"WHEN regexp_full_match({low}, '-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) "
            f"ELSE TRY_CAST({low} AS DOUBLE) END AS {c}")


CSV_TYPED_READ_SQL = (
    "WITH c AS (SELECT file_name, line_no, Name, " + ", ".join(_cast(c) for c in _CSV_ORDER)
    + " FROM planet_csv) SELECT *, Name IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in _CSV_ORDER) + " AS cast_ok FROM c"
)
INGEST_COUNTS_SQL = (
    f"WITH t AS ({CSV_TYPED_READ_SQL}), v AS (SELECT cast_ok AND length(Name) <= 100 "
    f"AND {_strip('Name')} <> '' AND Num_Moons >= 0 AND Minerals >= 0 "
    "AND NOT isnan(Gravity) AND Gravity > 0 AND NOT isnan(Sunlight_Hours) "
    "AND Sunlight_Hours BETWEEN 0 AND 24 AND NOT isnan(Rotation_Time) AND Rotation_Time > 0 "
    "AND Water_Presence IN (0, 1) AND Colonisable IN (0, 1) AS ok FROM t) "
    "SELECT count(*) AS total_processed, CAST(sum(CASE WHEN ok THEN 1 ELSE 0 END) AS BIGINT) AS success_count, "
    "CAST(sum(CASE WHEN ok THEN 0 ELSE 1 END) AS BIGINT) AS error_count FROM v"
)
