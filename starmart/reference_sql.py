"""Reference SQL (DuckDB dialect) stating what the jobs return, for tests.

Each query's SQL is its own file in ``starmart/plans/sql/`` named after the
job, over the source tables registered as views under their names.  Common
subqueries are shared here and substituted for ``{name}`` markers:

* ``lookup`` - first stored country_facts row per country;
* ``series1`` - one case_series row per uuid;
* ``conformed`` - filtered, keyed rows joined to ``lookup`` on exact country;
* ``counting`` - one row per location and calendar day, latest arrival wins.

DuckDB casts floats to integers by rounding and skips NULL in ``concat``, so
the SQL truncates explicitly and concatenates with ``||``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"

LOOKUP = """(SELECT * EXCLUDE (_pos, _k) FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY _pos) AS _k
  FROM (SELECT *, row_number() OVER () AS _pos FROM country_facts)
  WHERE country IS NOT NULL) WHERE _k = 1)"""

SERIES1 = """(SELECT * EXCLUDE (_u) FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid) AS _u FROM case_series) WHERE _u = 1)"""

CONFORMED = """(SELECT s.country, s.lat_, s.long_, s.confirmed, s.deaths, s.recovered, s.active,
  s.who_region, s.uuid, strftime(CAST(s.date AS DATE), '%Y%m%d') AS date_id,
  CAST(year(s.date) AS INTEGER) AS year, CAST(month(s.date) AS INTEGER) AS month,
  CAST(day(s.date) AS INTEGER) AS day, substr(lower(s.who_region), 1, 3) AS who_id,
  l.continent, l.population_2020,
  lower(substr(s.country, 1, 2) || CAST(CAST(trunc(s.lat_) AS INTEGER) AS VARCHAR)
        || CAST(CAST(trunc(s.long_) AS INTEGER) AS VARCHAR)) AS pop_loc_id
  FROM {series1} s JOIN {lookup} l ON s.country = l.country
  WHERE coalesce(s.confirmed <> 0 OR s.deaths <> 0 OR s.active <> 0, false))"""

COUNTING = """(SELECT * EXCLUDE (_k) FROM (
  SELECT country, province, lat_, long_, CAST(date AS DATE) AS day, uuid,
         confirmed, deaths, recovered, active, reported_at,
         row_number() OVER (PARTITION BY country, province, lat_, long_, CAST(date AS DATE)
                            ORDER BY reported_at DESC, uuid DESC) AS _k
  FROM case_series WHERE country IS NOT NULL AND date IS NOT NULL) WHERE _k = 1)"""


def _expand(text: str) -> str:
    parts = {"series1": SERIES1, "lookup": LOOKUP}
    parts["conformed"] = CONFORMED.format(**parts)
    parts["counting"] = COUNTING
    out = text
    for name, body in parts.items():
        out = out.replace("{" + name + "}", body)
    return out


def load(name: str) -> str:
    return _expand((SQL_DIR / f"{name}.sql").read_text())


ALL = {p.stem: load(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
