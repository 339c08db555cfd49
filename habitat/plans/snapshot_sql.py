"""Reference SQL (DuckDB dialect) for the latest-run queries.

Each constant states, over tables registered under their own names, what the
query of the same name in :mod:`habitat.plans.snapshot` returns.  The tests
run both and compare the rows.
"""

from __future__ import annotations

LATEST = (
    "WITH latest AS (SELECT * FROM snapshot_planets "
    "WHERE run_id = (SELECT max(run_id) FROM run_manifest))"
)


def _in(col: str, lo: float, hi: float) -> str:
    return f"(coalesce({col} BETWEEN {lo} AND {hi} AND NOT isnan(CAST({col} AS DOUBLE)), false))"


def _flag(col: str, lo: float, hi: float) -> str:
    return f"CASE WHEN {_in(col, lo, hi)} THEN 1 ELSE 0 END"


FLAGS = {
    "temperature_zone": _flag("Temperature", -50, 50),
    "earth_like_gravity": _flag("Gravity", 0.5, 2),
    "optimal_sunlight": _flag("Sunlight_Hours", 8, 16),
    "moderate_rotation": _flag("Rotation_Time", 12, 48),
    "mineral_richness": "CASE WHEN Minerals > 200 THEN 1 ELSE 0 END",
    "moon_stability": _flag("Num_Moons", 1, 5),
}
SCORE = (
    f"CAST(({FLAGS['temperature_zone']} + {FLAGS['earth_like_gravity']} + "
    f"{FLAGS['optimal_sunlight']} + Water_Presence + {FLAGS['moderate_rotation']}) / 5.0 AS DOUBLE)"
)
CLASS = (
    f"CASE WHEN {SCORE} >= 0.8 THEN 'Highly Habitable' WHEN {SCORE} >= 0.6 THEN 'Potentially Habitable' "
    f"WHEN {SCORE} >= 0.4 THEN 'Marginally Habitable' ELSE 'Not Habitable' END"
)
PRIORITY = (
    f"CASE WHEN {SCORE} >= 0.8 THEN 'HIGH' WHEN {SCORE} >= 0.6 THEN 'MEDIUM' "
    f"WHEN {SCORE} >= 0.4 THEN 'LOW' ELSE 'NONE' END"
)
STUDY = f"(coalesce(Water_Presence = 1, false) AND {_in('Temperature', -50, 50)})"
HABITABLE = (
    f"({_in('Temperature', -50, 50)} AND {_in('Gravity', 0.5, 2)} AND coalesce(Water_Presence = 1, false) "
    f"AND {_in('Sunlight_Hours', 8, 16)})"
)
LABEL = f"CASE WHEN {HABITABLE} THEN 'Potentiellement habitable' ELSE 'Non habitable' END"
TERMS = {
    "points_temperature": f"CASE WHEN {_in('Temperature', 0, 40)} THEN 20 ELSE 0 END",
    "points_gravity": f"CASE WHEN {_in('Gravity', 0.8, 1.2)} THEN 25 ELSE 0 END",
    "points_water": "CASE WHEN coalesce(Water_Presence = 1, false) THEN 30 ELSE 0 END",
    "points_sunlight": f"CASE WHEN {_in('Sunlight_Hours', 10, 14)} THEN 15 ELSE 0 END",
    "points_minerals": "CASE WHEN coalesce(Minerals > 500, false) THEN 10 ELSE 5 END",
}
COLONISATION = "CAST((" + " + ".join(TERMS.values()) + ") AS INTEGER)"
TIER = (
    f"CASE WHEN {COLONISATION} >= 80 THEN 'Excellent' WHEN {COLONISATION} >= 60 THEN 'Bon' "
    f"WHEN {COLONISATION} >= 40 THEN 'Moyen' ELSE 'Faible' END"
)

FEATURE_FLAGS_SQL = (
    f"{LATEST} SELECT Name, Num_Moons, Minerals, Gravity, Sunlight_Hours, Temperature, Rotation_Time, "
    + ", ".join(f"{v} AS {k}" for k, v in FLAGS.items()) + " FROM latest"
)
NONLINEAR_FEATURES_SQL = (
    f"{LATEST} SELECT Name, Temperature, Gravity, Sunlight_Hours, Temperature * Temperature AS "
    "temperature_squared, Gravity * Sunlight_Hours AS gravity_sunlight_interaction FROM latest"
)
HABITABILITY_SCORE_SQL = (
    f"{LATEST} SELECT Name, Temperature, Gravity, Sunlight_Hours, Rotation_Time, Water_Presence, "
    f"{SCORE} AS habitability_score FROM latest"
)
CLASSIFY_PRIORITY_SQL = (
    f"{LATEST} SELECT Name, Temperature, Water_Presence, {SCORE} AS habitability_score, "
    f"{CLASS} AS planet_class, {PRIORITY} AS priority, {STUDY} AS requires_further_study FROM latest"
)
HABITABILITY_LABEL_SQL = (
    f"{LATEST} SELECT Name, Temperature, Gravity, Water_Presence, Sunlight_Hours, "
    f"{LABEL} AS conditions_habitables FROM latest"
)
COLONISATION_SCORE_SQL = (
    f"{LATEST} SELECT Name, Temperature, Gravity, Water_Presence, Sunlight_Hours, Minerals, "
    f"{COLONISATION} AS score_colonisation, {TIER} AS potentiel_colonisation FROM latest"
)
SCORE_BREAKDOWN_SQL = (
    f"{LATEST} SELECT Name, " + ", ".join(f"CAST({v} AS INTEGER) AS {k}" for k, v in TERMS.items())
    + f", {COLONISATION} AS points_total, CASE WHEN {COLONISATION} >= 80 THEN 'EXCELLENTE' "
    f"WHEN {COLONISATION} >= 60 THEN 'BONNE' WHEN {COLONISATION} >= 40 THEN 'POSSIBLE' "
    "ELSE 'DIFFICILE' END AS recommandation FROM latest"
)
TEMPERATE_ZONE_SQL = (
    f"{LATEST} SELECT Name, Temperature, Water_Presence, Gravity, Minerals FROM latest "
    f"WHERE {_in('Temperature', -50, 50)}"
)
HABITABLE_LIST_SQL = (
    f"{LATEST} SELECT Name, Gravity, Temperature, Sunlight_Hours, Water_Presence, Num_Moons "
    f"FROM latest WHERE {HABITABLE}"
)
FURTHER_STUDY_LIST_SQL = (
    f"{LATEST} SELECT Name, Temperature, Water_Presence, {SCORE} AS habitability_score, "
    f"{CLASS} AS planet_class FROM latest WHERE {STUDY}"
)
TOP_COLONISATION_SQL = (
    f"{LATEST}, scored AS (SELECT Name, {COLONISATION} AS score_colonisation, {TIER} AS "
    "potentiel_colonisation, Temperature, Gravity, Water_Presence, Minerals FROM latest), "
    "ranked AS (SELECT CAST(row_number() OVER (ORDER BY score_colonisation DESC, Name ASC NULLS LAST, "
    "Temperature ASC NULLS LAST, Gravity ASC NULLS LAST, Water_Presence ASC NULLS LAST, "
    "Minerals ASC NULLS LAST) AS INTEGER) AS position, * FROM scored) "
    "SELECT * FROM ranked WHERE position <= 10"
)
TOP_HABITABLE_SQL = (
    f"{LATEST}, scored AS (SELECT Name, {SCORE} AS habitability_score, {CLASS} AS planet_class, "
    "Temperature, Water_Presence FROM latest), ranked AS (SELECT CAST(row_number() OVER (ORDER BY "
    "habitability_score DESC, Name ASC NULLS LAST, Temperature ASC NULLS LAST, Water_Presence ASC) "
    "AS INTEGER) AS position, * FROM scored WHERE habitability_score > 0.5) "
    "SELECT * FROM ranked WHERE position <= 10"
)
LEADERBOARD_RANK_SQL = (
    f"{TOP_COLONISATION_SQL.replace('SELECT * FROM ranked WHERE position <= 10', '')}"
    ", board AS (SELECT * FROM ranked WHERE position <= 10), "
    "asked AS (SELECT requested_name, count(*) AS requests FROM planet_watchlist "
    "WHERE requested_name IS NOT NULL GROUP BY requested_name) "
    "SELECT a.requested_name, (SELECT CAST(min(position) AS INTEGER) FROM board b "
    "WHERE b.Name = a.requested_name) AS rang, (SELECT CAST(count(*) AS INTEGER) FROM board) "
    "AS board_size, a.requests FROM asked a"
)
PLANET = ("Name, Num_Moons, Minerals, Gravity, Sunlight_Hours, Temperature, Rotation_Time, "
          "Water_Presence, Colonisable")
LOOKUP_BY_NAME_SQL = (
    f"{LATEST}, pairs AS (SELECT w.watch_id, w.requested_name, "
    + ", ".join(f"l.{c}" for c in PLANET.split(", "))
    + " FROM planet_watchlist w JOIN latest l ON w.requested_name = l.Name) "
    "SELECT *, count(*) OVER (PARTITION BY watch_id) AS matches FROM pairs"
)
SNAPSHOT_PRESENCE_AUDIT_SQL = (
    f"{LATEST}, names AS (SELECT DISTINCT requested_name FROM planet_watchlist "
    "WHERE requested_name IS NOT NULL), c AS (SELECT Name, count(*) AS n FROM latest GROUP BY Name) "
    "SELECT requested_name, coalesce(c.n, 0) AS raw_count, coalesce(c.n, 0) AS habitability_count, "
    "coalesce(c.n, 0) AS colonisation_count, coalesce(c.n, 0) > 0 AS passed "
    "FROM names LEFT JOIN c ON names.requested_name = c.Name"
)
BASIC_STATS_SQL = (
    f"{LATEST} SELECT count(*) AS total_planetes, avg(Gravity) AS gravite_moyenne, "
    "avg(Temperature) AS temperature_moyenne, avg(Sunlight_Hours) AS heures_soleil_moyenne, "
    "avg(Rotation_Time) AS rotation_moyenne, avg(Num_Moons) AS lunes_moyenne, "
    "CAST(sum(Minerals) AS BIGINT) AS mineraux_total, min(Temperature) AS temp_min, "
    "max(Temperature) AS temp_max FROM latest"
)
_DESCRIBED = ["Minerals", "Gravity", "Sunlight_Hours", "Temperature", "Rotation_Time", "Num_Moons",
              "temperature_zone", "earth_like_gravity", "optimal_sunlight", "moderate_rotation",
              "habitability_score"]
DESCRIBE_COLUMNS_SQL = (
    f"{LATEST}, d AS (SELECT *, " + ", ".join(f"{FLAGS[k]} AS {k}" for k in list(FLAGS)[:4])
    + f", {SCORE} AS habitability_score FROM latest) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", count({c}) AS count, CAST(avg({c}) AS DOUBLE) AS mean, "
        f"CAST(stddev_samp({c}) AS DOUBLE) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
        f"CAST(max({c}) AS DOUBLE) AS max FROM d" for c in _DESCRIBED)
)
VALUE_COUNTS_SQL = (
    f"{LATEST}, l AS (SELECT CAST(Water_Presence AS VARCHAR) AS Water_Presence, "
    f"CAST(Colonisable AS VARCHAR) AS Colonisable, {LABEL} AS conditions_habitables, "
    f"{TIER} AS potentiel_colonisation, {CLASS} AS planet_class, {PRIORITY} AS priority FROM latest) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS count FROM l GROUP BY {c}"
        for c in ["Water_Presence", "Colonisable", "conditions_habitables", "potentiel_colonisation",
                  "planet_class", "priority"])
)
FLAG_DISTRIBUTION_SQL = (
    f"{LATEST} SELECT 'Water_Presence' AS flag, Water_Presence AS value, 'presence_eau' AS label_column, "
    "CASE WHEN Water_Presence = 1 THEN 'Oui' ELSE 'Non' END AS label, count(*) AS count FROM latest "
    "GROUP BY Water_Presence UNION ALL SELECT 'Colonisable', Colonisable, 'colonisable_label', "
    "CASE WHEN Colonisable = 1 THEN 'Oui' ELSE 'Non' END, count(*) FROM latest GROUP BY Colonisable"
)
TEMPERATURE_ZONES_SQL = (
    f"{LATEST} SELECT CASE WHEN Temperature IS NULL OR isnan(Temperature) THEN 'Très chaud' "
    "WHEN Temperature < -50 THEN 'Très froid' WHEN Temperature < 0 THEN 'Froid' "
    "WHEN Temperature < 50 THEN 'Tempéré' WHEN Temperature < 100 THEN 'Chaud' ELSE 'Très chaud' END "
    "AS Temperature_Zone, count(*) AS count FROM latest GROUP BY 1"
)
TEMPERATURE_BANDS_SQL = (
    f"{LATEST}, b AS (SELECT CASE WHEN isnan(Temperature) THEN NULL "
    "WHEN Temperature >= -100 AND Temperature < 0 THEN 'Très froid' "
    "WHEN Temperature >= 0 AND Temperature < 20 THEN 'Froid' "
    "WHEN Temperature >= 20 AND Temperature < 40 THEN 'Tempéré' "
    "WHEN Temperature >= 40 AND Temperature < 80 THEN 'Chaud' "
    "WHEN Temperature >= 80 AND Temperature < 200 THEN 'Très chaud' END AS band FROM latest) "
    "SELECT band, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM latest) AS percentage "
    "FROM b WHERE band IS NOT NULL GROUP BY band"
)
WATER_GROUP_MEANS_SQL = (
    f"{LATEST} SELECT Water_Presence, count(*) AS nombre_planetes, avg(Temperature) AS "
    "temperature_moyenne, avg(Gravity) AS gravite_moyenne, avg(Minerals) AS mineraux_moyenne, "
    "avg(Sunlight_Hours) AS soleil_moyen, avg(Num_Moons) AS lunes_moyenne FROM latest "
    "GROUP BY Water_Presence"
)
WATER_TEMPERATURE_SQL = (
    f"{LATEST} SELECT Water_Presence, avg(Temperature) AS temp_moyenne, min(Temperature) AS temp_min, "
    "max(Temperature) AS temp_max, stddev_samp(Temperature) AS temp_stddev FROM latest "
    "GROUP BY Water_Presence"
)
WATER_MINERALS_SQL = (
    f"{LATEST} SELECT Water_Presence, avg(Minerals) AS mineraux_moyenne, min(Minerals) AS "
    "mineraux_min, max(Minerals) AS mineraux_max FROM latest GROUP BY Water_Presence"
)
COLONISABLE_COHORTS_SQL = (
    f"{LATEST}, labels AS (SELECT 1 AS Colonisable UNION ALL SELECT 0) "
    "SELECT l.Colonisable, count(t.Colonisable) AS count, avg(t.Temperature) AS temp_moyenne, "
    "avg(t.Gravity) AS gravite_moyenne, avg(t.Minerals) AS mineraux_moyenne, avg(t.Sunlight_Hours) "
    "AS soleil_moyen, avg(t.Water_Presence) AS eau_moyenne, avg(t.Num_Moons) AS lunes_moyenne "
    "FROM labels l LEFT JOIN latest t ON t.Colonisable = l.Colonisable GROUP BY l.Colonisable"
)
WATER_CROSSTAB_SQL = (
    f"{LATEST} SELECT coalesce(CAST(Water_Presence AS VARCHAR), 'null') AS Water_Presence_Colonisable, "
    "CAST(sum(CASE WHEN Colonisable = 0 THEN 1 ELSE 0 END) AS BIGINT) AS \"0\", "
    "CAST(sum(CASE WHEN Colonisable = 1 THEN 1 ELSE 0 END) AS BIGINT) AS \"1\" FROM latest "
    "GROUP BY Water_Presence"
)
HABITABILITY_STATS_SQL = (
    f"{LATEST} SELECT {LABEL} AS conditions_habitables, count(*) AS nombre_planetes, avg(Gravity) AS "
    "gravite_moyenne, avg(Temperature) AS temperature_moyenne, avg(Sunlight_Hours) AS "
    "heures_soleil_moyenne FROM latest GROUP BY 1"
)
TIER_DISTRIBUTION_SQL = (
    f"{LATEST} SELECT {TIER} AS potentiel_colonisation, count(*) AS nombre_planetes, "
    f"avg({COLONISATION}) AS score_moyen FROM latest GROUP BY 1"
)
_CORR_COLS = ["Num_Moons", "Minerals", "Gravity", "Sunlight_Hours", "Temperature", "Rotation_Time",
              "Water_Presence", "Colonisable"]


def _pair(i: int, j: int) -> str:
    a, b = _CORR_COLS[i], _CORR_COLS[j]
    ok = (f"{a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan(CAST({a} AS DOUBLE)) "
          f"AND NOT isnan(CAST({b} AS DOUBLE))")
    if i == j:
        r = (f"CASE WHEN count(*) >= 2 AND stddev_samp(CAST({a} AS DOUBLE)) > 0 THEN 1.0 END")
    else:
        r = (f"CASE WHEN stddev_samp(CAST({a} AS DOUBLE)) > 0 AND stddev_samp(CAST({b} AS DOUBLE)) > 0 "
             f"THEN covar_samp({a}, {b}) / (stddev_samp(CAST({a} AS DOUBLE)) * "
             f"stddev_samp(CAST({b} AS DOUBLE))) END")
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, {i} AS pos_a, {j} AS pos_b, "
            f"CAST({r} AS DOUBLE) AS r FROM latest WHERE {ok}")


CORRELATION_MATRIX_SQL = f"{LATEST} " + " UNION ALL ".join(
    _pair(i, j) for i in range(len(_CORR_COLS)) for j in range(len(_CORR_COLS)))
SIGNIFICANT_PAIRS_SQL = (
    f"WITH m AS ({CORRELATION_MATRIX_SQL}) SELECT col_a, col_b, r FROM m "
    "WHERE pos_a < pos_b AND r IS NOT NULL AND abs(r) > 0.3"
)
_OUTLIER_COLS = ["Minerals", "Gravity", "Temperature", "Sunlight_Hours", "Rotation_Time"]
_LONG = f"{LATEST}, v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS x FROM latest WHERE {c} IS NOT NULL "
    f"AND NOT isnan(CAST({c} AS DOUBLE))" for c in _OUTLIER_COLS) + ")"
IQR_BOUNDS_SQL = (
    f"{_LONG}, r AS (SELECT \"column\", x, row_number() OVER (PARTITION BY \"column\" ORDER BY x) AS k, "
    "count(*) OVER (PARTITION BY \"column\") AS n FROM v), "
    "q AS (SELECT \"column\", max(CASE WHEN k = greatest(1, ceil(0.25 * n)) THEN x END) AS q1, "
    "max(CASE WHEN k = greatest(1, ceil(0.5 * n)) THEN x END) AS median, "
    "max(CASE WHEN k = greatest(1, ceil(0.75 * n)) THEN x END) AS q3 FROM r GROUP BY \"column\") "
    "SELECT \"column\", q1, median, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, "
    "q3 + 1.5 * (q3 - q1) AS upper_fence FROM q"
)
IQR_OUTLIERS_SQL = (
    f"WITH b AS ({IQR_BOUNDS_SQL}), {LATEST[5:]}, u AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", Name, CAST({c} AS DOUBLE) AS value, Water_Presence, Colonisable "
        f"FROM latest" for c in _OUTLIER_COLS)
    + ") SELECT u.\"column\", u.Name, u.value, u.Water_Presence, u.Colonisable FROM u JOIN b "
    "ON u.\"column\" = b.\"column\" WHERE u.value IS NOT NULL AND NOT isnan(u.value) "
    "AND (u.value < b.lower_fence OR u.value > b.upper_fence)"
)
ANALYTICS_SUMMARY_SQL = (
    f"WITH o AS ({IQR_OUTLIERS_SQL}), {LATEST[5:]} SELECT CAST(count(*) AS INTEGER) AS total_planets, "
    "CAST(count_if(Water_Presence = 1) AS INTEGER) AS water_bearing_planets, "
    "CAST(count_if(Colonisable = 1) AS INTEGER) AS colonizable_planets, 'completed' AS "
    "correlation_analysis, true AS clustering_completed, CAST((SELECT count(*) FROM o) AS INTEGER) "
    "AS anomalies_detected FROM latest"
)
