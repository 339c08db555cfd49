"""Reference SQL (DuckDB dialect) for the survey queries in :mod:`habitat.plans.survey`."""

from __future__ import annotations

_MEASURES = ["masse", "rayon", "distance", "temperature"]
_TARGET = ["masse", "rayon", "distance", "temperature", "eau"]


def _r(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    x, y = f"CASE WHEN {both} THEN CAST({a} AS DOUBLE) END", f"CASE WHEN {both} THEN CAST({b} AS DOUBLE) END"
    return (f"CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 THEN "
            f"covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END")


TARGET_CORRELATIONS_SQL = (
    "WITH c AS (" + " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({_r(f, 'habitable')} AS DOUBLE) AS r FROM survey_planets"
        for f in _TARGET)
    + ") SELECT feature, r, CAST(row_number() OVER (ORDER BY abs(r) DESC, feature) AS INTEGER) AS rank "
    "FROM c WHERE r IS NOT NULL AND abs(r) > 0.3"
)
_QUARTS = "WITH q AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS col, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 "
    f"FROM survey_planets" for c in _MEASURES) + ")"
OUTLIER_ENTITIES_SQL = (
    f"{_QUARTS} SELECT DISTINCT s.nom FROM survey_planets s WHERE "
    + " OR ".join(
        f"(s.{c} < (SELECT q1 - 1.5 * (q3 - q1) FROM q WHERE col = '{c}') "
        f"OR s.{c} > (SELECT q3 + 1.5 * (q3 - q1) FROM q WHERE col = '{c}'))" for c in _MEASURES)
)
QUARTILE_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max, "
    "(SELECT count(*) FROM survey_planets WHERE habitable = 1) AS habitable_total, "
    "(SELECT count(*) FROM survey_planets WHERE habitable = 0) AS non_habitable_total "
    "FROM survey_planets" for c in _MEASURES
)
RUN_INVENTORY_SQL = (
    "WITH s AS (SELECT run_id, count(*) AS row_count, count(DISTINCT Name) AS distinct_names "
    "FROM snapshot_planets GROUP BY run_id), m AS (SELECT DISTINCT run_id FROM run_manifest), "
    "a AS (SELECT coalesce(s.run_id, m.run_id) AS run_id, coalesce(s.row_count, 0) AS row_count, "
    "coalesce(s.distinct_names, 0) AS distinct_names, m.run_id IS NOT NULL AS complete "
    "FROM s FULL OUTER JOIN m ON s.run_id = m.run_id) "
    "SELECT *, coalesce(run_id = (SELECT max(run_id) FROM a WHERE complete), false) AS latest_complete FROM a"
)
