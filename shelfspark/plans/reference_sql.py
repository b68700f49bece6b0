"""Reference SQL (DuckDB dialect) stating what jobs return, for tests.

Each constant is one SELECT over the tables registered as views under their
own names (apps, app_updates, hover_events, column_labels). They are written
independently of the Spark plans: the trend uses regr_slope over a
zero-filled series, merges use windows over each app's history, and the
deterministic k-means is Lloyd's iteration unrolled into materialised steps.
"""

from __future__ import annotations

from shelfspark.functions.columns import YEAR_PATTERN
from shelfspark.schema import DISPLAY_LABELS

YEAR = f"TRY_CAST(regexp_extract(release_date, '{YEAR_PATTERN}', 2) AS INTEGER)"

VALID_OP = "lower(trim(op)) IN ('upsert', 'delete')"

RELEASE_YEAR_SQL = f"SELECT appID, release_date, {YEAR} AS year FROM apps"

YEAR_BOUNDS_SQL = f"SELECT min({YEAR}) AS min_year, max({YEAR}) AS max_year FROM apps"

COUNT_IN_YEAR_SQL = f"SELECT 2020 AS year, count(*) FILTER (WHERE {YEAR} = 2020) AS n FROM apps"


def _series(source: str) -> str:
    return f"""
c AS (SELECT year, count(*) AS n FROM (SELECT {YEAR} AS year FROM {source}) WHERE year IS NOT NULL GROUP BY year),
s AS (SELECT g.year::INTEGER AS year, coalesce(c.n, 0)::BIGINT AS n
      FROM (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM c) g LEFT JOIN c USING (year)),
f AS (SELECT CASE WHEN count(*) >= 2 THEN regr_slope(n, year) END AS slope,
             CASE WHEN count(*) >= 2 THEN regr_intercept(n, year) END AS intercept,
             count(*)::INTEGER AS years FROM s)"""


RELEASE_TREND_SQL = f"""WITH {_series('apps')}
SELECT s.year, s.n, f.slope * s.year + f.intercept AS fitted FROM s, f"""

TREND_FIT_SQL = f"""WITH {_series('apps')}
SELECT slope, intercept, years FROM f"""

TREND_LINE_SQL = f"""WITH {_series('apps')}
SELECT i::INTEGER AS i, 1997 + i * 26 / 99 AS x, f.slope * (1997 + i * 26 / 99) + f.intercept AS y
FROM range(100) r(i), f"""

TREND_RESIDUALS_SQL = f"""WITH {_series('apps')}
SELECT s.year, s.n, f.slope * s.year + f.intercept AS fitted, s.n - (f.slope * s.year + f.intercept) AS residual
FROM s, f"""

TREND_POINT_LABELS_SQL = f"""WITH {_series('apps')}
SELECT year, n, 'Year: ' || year || chr(10) || 'Games Published: ' || n AS label FROM s"""

YEARLY_DISTINCT_APPS_SQL = f"""WITH d AS (SELECT appID, {YEAR} AS year FROM apps),
c AS (SELECT year, count(DISTINCT appID) AS apps, count(*) AS rows FROM d WHERE year IS NOT NULL GROUP BY year)
SELECT g.year::INTEGER AS year, coalesce(c.apps, 0)::BIGINT AS apps, coalesce(c.rows, 0)::BIGINT AS rows
FROM (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM c) g LEFT JOIN c USING (year)"""


def _group_slope(group_expr: str, source: str) -> str:
    return f"""WITH r AS ({source}),
c AS (SELECT g, year, count(*) AS n FROM r GROUP BY g, year),
b AS (SELECT g, min(year) AS lo, max(year) AS hi, sum(n) AS releases FROM c GROUP BY g),
s AS (SELECT b.g, y.year, coalesce(c.n, 0) AS n
      FROM b, LATERAL (SELECT unnest(range(b.lo, b.hi + 1)) AS year) y
      LEFT JOIN c ON c.g = b.g AND c.year = y.year)
SELECT b.g AS {group_expr}, b.lo::INTEGER AS first_year, b.hi::INTEGER AS last_year, b.releases::BIGINT AS releases,
       CASE WHEN b.hi > b.lo THEN (SELECT regr_slope(s.n, s.year) FROM s WHERE s.g = b.g) END AS slope
FROM b"""


TREND_BY_DEVELOPER_SQL = _group_slope(
    "developer",
    f"SELECT trim(developer) AS g, {YEAR} AS year FROM apps "
    f"WHERE {YEAR} IS NOT NULL AND trim(developer) <> ''",
)

TREND_BY_GENRE_SQL = _group_slope(
    "genre",
    f"SELECT DISTINCT rid, g, year FROM (SELECT row_number() OVER () AS rid, {YEAR} AS year, "
    f"unnest(string_split(genre, ',')) AS part FROM apps), LATERAL (SELECT trim(part) AS g) "
    f"WHERE year IS NOT NULL AND g <> ''",
)

TREND_BY_TYPE_SQL = _group_slope(
    "type",
    f"SELECT lower(trim(type)) AS g, {YEAR} AS year FROM apps "
    f"WHERE {YEAR} IS NOT NULL AND lower(trim(type)) <> ''",
)

UNDATED_RELEASE_DATES_SQL = f"SELECT release_date, count(*) AS n FROM apps WHERE {YEAR} IS NULL GROUP BY release_date"

COLUMN_REPORT_SQL = "SELECT appID, name, price, release_date FROM apps"

LOOKUP_BY_ID_SQL = """SELECT appID, name, price, release_date FROM apps
WHERE appID IN (SELECT appID FROM app_updates)"""

CATALOG_COLUMNS_SQL = (
    "appID, name, short_description, developer, publisher, genre, tags, type, categories, owners, "
    "positive_reviews, negative_reviews, price, initial_price, discount, ccu, languages, platforms, "
    "release_date, required_age, website, header_image"
)

_REST = [
    "name", "short_description", "developer", "publisher", "genre", "tags", "type", "categories",
    "owners", "initial_price", "discount", "ccu", "languages", "platforms", "release_date",
    "required_age", "website", "header_image",
]

_PREFERENCE = (
    "positive_reviews DESC NULLS LAST, price DESC NULLS LAST, negative_reviews ASC NULLS FIRST, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in _REST)
)

CATALOG_DEDUPE_SQL = f"""SELECT {CATALOG_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY appID ORDER BY {_PREFERENCE}) AS rn FROM apps) WHERE rn = 1"""

DUPLICATE_APPS_SQL = f"""SELECT appID, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT {CATALOG_COLUMNS_SQL} FROM apps b WHERE b.appID = a.appID)) AS distinct_rows
FROM apps a GROUP BY appID HAVING count(*) >= 2"""

_ORDER_ALL = ", ".join(f"{c} ASC NULLS FIRST" for c in CATALOG_COLUMNS_SQL.split(", "))


def _cut(c: str) -> str:
    return f"CASE WHEN length({c}) > 20 THEN substring({c}, 1, 17) || '...' ELSE {c} END AS {c}"


PREVIEW_SQL = f"""SELECT row_number() OVER (ORDER BY {_ORDER_ALL})::INTEGER AS rank, appID, {_cut('name')},
  {_cut('short_description')}, price FROM apps ORDER BY {_ORDER_ALL} LIMIT 20"""

CROWDED_POINTS_SQL = """SELECT row_number() OVER (ORDER BY items DESC, price, positive_reviews)::INTEGER AS rank,
  price, positive_reviews, items FROM (
  SELECT price, positive_reviews, count(DISTINCT appID) AS items FROM apps
  WHERE price IS NOT NULL AND positive_reviews IS NOT NULL GROUP BY price, positive_reviews)
ORDER BY items DESC, price, positive_reviews LIMIT 20"""

CLUSTER_INPUT_SQL = """SELECT appID, name, price::DOUBLE AS f0, positive_reviews::DOUBLE AS f1,
  negative_reviews::DOUBLE AS f2 FROM apps
WHERE price IS NOT NULL AND positive_reviews IS NOT NULL AND negative_reviews IS NOT NULL"""

UPDATES_DEDUPE_SQL = "SELECT DISTINCT ON (update_id) * FROM app_updates"

UPDATES_QUARANTINE_SQL = f"""SELECT DISTINCT update_id, appID, op,
  CASE WHEN op IS NULL THEN 'missing_op' ELSE 'unknown_op' END AS reason
FROM app_updates WHERE op IS NULL OR NOT ({VALID_OP})"""

_DAY = "CAST(observed_at AT TIME ZONE 'UTC' AS DATE)"

DAILY_CCU_PEAKS_SQL = f"""SELECT appID, {_DAY} AS day, max(ccu) AS peak_ccu, count(DISTINCT update_id) AS samples
FROM app_updates WHERE {VALID_OP} AND lower(trim(op)) = 'upsert' AND ccu IS NOT NULL GROUP BY ALL"""

TOP_UPDATED_APPS_SQL = """WITH u AS (SELECT appID, count(DISTINCT update_id) AS updates FROM app_updates GROUP BY appID)
SELECT row_number() OVER (ORDER BY updates DESC, appID)::INTEGER AS rank, appID, updates,
  updates / (SELECT count(DISTINCT update_id) FROM app_updates) AS share
FROM u ORDER BY updates DESC, appID LIMIT 20"""

NEW_APPS_FROM_UPDATES_SQL = f"""WITH u AS (SELECT DISTINCT update_id, appID, observed_at, name FROM app_updates
  WHERE {VALID_OP} AND lower(trim(op)) = 'upsert' AND appID NOT IN (SELECT appID FROM apps))
SELECT appID, min(observed_at) AS first_observed_at, count(*) AS upserts,
  arg_max(name, (observed_at, update_id)) FILTER (WHERE name IS NOT NULL) AS name
FROM u GROUP BY appID"""

LATE_UPDATES_SQL = """WITH u AS (SELECT DISTINCT update_id, appID, observed_at, ingested_at FROM app_updates),
m AS (SELECT *, max(observed_at) OVER (PARTITION BY appID ORDER BY update_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before FROM u)
SELECT update_id, appID, observed_at, ingested_at,
  (epoch_us(ingested_at) - epoch_us(observed_at)) / 1e6 AS lag_seconds
FROM m WHERE newest_before > observed_at"""

PRICE_HISTORY_SQL = f"""WITH u AS (SELECT DISTINCT update_id, appID, observed_at, price FROM app_updates
  WHERE {VALID_OP} AND lower(trim(op)) = 'upsert' AND price IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(price) OVER w IS DISTINCT FROM price THEN 1 ELSE 0 END AS starts FROM u
      WINDOW w AS (PARTITION BY appID ORDER BY observed_at, update_id)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY appID ORDER BY observed_at, update_id ROWS UNBOUNDED PRECEDING) AS run_no FROM f),
g AS (SELECT appID, run_no::INTEGER AS run_no, any_value(price) AS price, min(observed_at) AS valid_from, count(*) AS updates
      FROM r GROUP BY appID, run_no)
SELECT appID, run_no, price, valid_from, lead(valid_from) OVER (PARTITION BY appID ORDER BY run_no) AS valid_to, updates FROM g"""

_FIELDS = ["name", "price", "positive_reviews", "negative_reviews", "release_date"]


def _merge(updates_filter: str = "TRUE") -> str:
    """Catalog merge stated directly: the last valid update decides presence;
    each field takes its last reported value after the last delete, else the
    catalog value when the app was never deleted."""
    last_values = ",\n  ".join(
        f"arg_max({f}, (observed_at, update_id)) FILTER (WHERE {f} IS NOT NULL AND after_delete) AS u_{f}"
        for f in _FIELDS
    )
    picks = ",\n  ".join(
        f"CASE WHEN s.appID IS NULL THEN b.{f} WHEN s.u_{f} IS NOT NULL THEN s.u_{f} "
        f"WHEN s.ever_deleted THEN NULL ELSE b.{f} END AS {f}"
        for f in _FIELDS
    )
    return f"""WITH b AS ({CATALOG_DEDUPE_SQL}),
v AS (SELECT DISTINCT * FROM app_updates WHERE {VALID_OP} AND ({updates_filter})),
d AS (SELECT appID, max((observed_at, update_id)) FILTER (WHERE lower(trim(op)) = 'delete') AS last_delete FROM v GROUP BY appID),
x AS (SELECT v.*, d.last_delete IS NULL OR (v.observed_at, v.update_id) > d.last_delete AS after_delete,
        d.last_delete IS NOT NULL AS ever_deleted FROM v JOIN d USING (appID)),
s AS (SELECT appID, bool_or(ever_deleted) AS ever_deleted,
  arg_max(lower(trim(op)), (observed_at, update_id)) AS last_op,
  max(observed_at) FILTER (WHERE (observed_at, update_id) = (SELECT max((observed_at, update_id)) FROM x x2 WHERE x2.appID = x.appID)) AS last_at,
  {last_values}
  FROM x GROUP BY appID)
SELECT coalesce(b.appID, s.appID) AS appID,
  {picks},
  s.last_at AS last_observed_at
FROM b FULL OUTER JOIN s ON b.appID = s.appID
WHERE s.appID IS NULL OR s.last_op = 'upsert'"""


CATALOG_APPLY_UPDATES_SQL = _merge()

CATALOG_AS_OF_SQL = _merge("ingested_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'")

CATALOG_TREND_AFTER_UPDATES_SQL = f"""WITH m AS ({CATALOG_APPLY_UPDATES_SQL}), {_series('m')}
SELECT s.year, s.n, f.slope * s.year + f.intercept AS fitted FROM s, f"""

CATALOG_CHANGE_SUMMARY_SQL = f"""WITH a AS ({CATALOG_APPLY_UPDATES_SQL}), b AS ({CATALOG_DEDUPE_SQL})
SELECT coalesce(a.appID, b.appID) AS appID,
  CASE WHEN b.appID IS NULL THEN 'added' WHEN a.appID IS NULL THEN 'removed' ELSE 'changed' END AS kind
FROM a FULL OUTER JOIN b ON a.appID = b.appID
WHERE a.appID IS NULL OR b.appID IS NULL OR """ + " OR ".join(
    f"a.{f} IS DISTINCT FROM b.{f}" for f in _FIELDS
)

_ITEMS = """pts AS (SELECT appID, unnest([
  {'xa': 'price', 'ya': 'price', 'xv': price::DOUBLE, 'yv': price::DOUBLE},
  {'xa': 'price', 'ya': 'positive_reviews', 'xv': price::DOUBLE, 'yv': positive_reviews::DOUBLE},
  {'xa': 'price', 'ya': 'negative_reviews', 'xv': price::DOUBLE, 'yv': negative_reviews::DOUBLE},
  {'xa': 'positive_reviews', 'ya': 'price', 'xv': positive_reviews::DOUBLE, 'yv': price::DOUBLE},
  {'xa': 'positive_reviews', 'ya': 'positive_reviews', 'xv': positive_reviews::DOUBLE, 'yv': positive_reviews::DOUBLE},
  {'xa': 'positive_reviews', 'ya': 'negative_reviews', 'xv': positive_reviews::DOUBLE, 'yv': negative_reviews::DOUBLE},
  {'xa': 'negative_reviews', 'ya': 'price', 'xv': negative_reviews::DOUBLE, 'yv': price::DOUBLE},
  {'xa': 'negative_reviews', 'ya': 'positive_reviews', 'xv': negative_reviews::DOUBLE, 'yv': positive_reviews::DOUBLE},
  {'xa': 'negative_reviews', 'ya': 'negative_reviews', 'xv': negative_reviews::DOUBLE, 'yv': negative_reviews::DOUBLE}
]) AS p FROM apps),
req AS (SELECT event_id,
  CASE WHEN x_axis = 'price' THEN round_even(x * 100, 0) ELSE x END AS px,
  CASE WHEN y_axis = 'price' THEN round_even(y * 100, 0) ELSE y END AS py, x_axis, y_axis, selection FROM hover_events)"""

HOVER_POINT_ITEMS_SQL = f"""WITH {_ITEMS}
SELECT DISTINCT req.event_id, pts.appID FROM req JOIN pts
  ON pts.p.xa = req.x_axis AND pts.p.ya = req.y_axis AND pts.p.xv = req.px AND pts.p.yv = req.py"""


def lloyd_sql(features: list[str], k: int, iterations: int, source: str = "apps", prelude: str = "") -> str:
    """Deterministic k-means unrolled: one materialised assignment and move per step."""
    fs = [f"f{i}" for i in range(len(features))]
    gs = [f"g{i}" for i in range(len(features))]
    present = " AND ".join(f"{f} IS NOT NULL" for f in features)
    dist = " + ".join(f"(v.{f} - c.{g}) * (v.{f} - c.{g})" for f, g in zip(fs, gs))
    parts = [
        "pts AS MATERIALIZED (SELECT *, row_number() OVER () AS rid, "
        + ", ".join(f"{f}::DOUBLE AS {x}" for f, x in zip(features, fs))
        + f" FROM {source} WHERE {present})",
        f"v AS MATERIALIZED (SELECT {', '.join(fs)}, count(*) AS w, min(appID) AS first FROM pts GROUP BY ALL)",
        f"c0 AS MATERIALIZED (SELECT (row_number() OVER (ORDER BY first, {', '.join(fs)}) - 1)::INTEGER AS c, "
        + ", ".join(f"{f} AS {g}" for f, g in zip(fs, gs))
        + f" FROM v ORDER BY first, {', '.join(fs)} LIMIT {k})",
    ]

    def assign(step: int, source: str, row_key: list[str]) -> str:
        return (
            f"a{step} AS MATERIALIZED (SELECT * FROM (SELECT v.*, c.c, row_number() OVER "
            f"(PARTITION BY {', '.join('v.' + f for f in row_key)} ORDER BY {dist}, c.c) AS rn "
            f"FROM {source} v, c{step - 1} c) WHERE rn = 1)"
        )

    for step in range(1, iterations + 1):
        parts.append(assign(step, "v", fs))
        means = ", ".join(f"sum(w * {f}) / sum(w) AS {g}" for f, g in zip(fs, gs))
        keep = ", ".join(f"coalesce(m.{g}, p.{g}) AS {g}" for g in gs)
        parts.append(
            f"c{step} AS MATERIALIZED (SELECT p.c, {keep} FROM c{step - 1} p LEFT JOIN "
            f"(SELECT c, {means} FROM a{step} GROUP BY c) m ON m.c = p.c)"
        )
    parts.append(assign(iterations + 1, "pts", ["rid"]))
    return "WITH " + (prelude + ",\n" if prelude else "") + ",\n".join(parts)


def _lloyd_tail(features, k, iterations, select: str) -> str:
    return lloyd_sql(features, k, iterations) + f"\n{select}"


_F3 = ["price", "positive_reviews", "negative_reviews"]
_LAST = "a21"

KMEANS_CLUSTERS_LLOYD_SQL = _lloyd_tail(
    _F3, 4, 20, f"SELECT appID, price, positive_reviews, negative_reviews, c AS prediction FROM {_LAST}"
)

KMEANS_REVIEWS_ONLY_SQL = _lloyd_tail(
    ["positive_reviews", "negative_reviews"], 4, 20,
    f"SELECT appID, positive_reviews, negative_reviews, c AS prediction FROM {_LAST}",
)

CLUSTER_MEMBERS_SQL = _lloyd_tail(
    _F3, 4, 20, f"SELECT appID, price, positive_reviews, negative_reviews FROM {_LAST} WHERE c = 0"
)

CLUSTER_REPORT_SQL = _lloyd_tail(
    _F3, 4, 20,
    f"""SELECT * FROM (SELECT c AS prediction, row_number() OVER (PARTITION BY c ORDER BY appID, price,
  positive_reviews, negative_reviews, name NULLS FIRST)::INTEGER AS rank, appID, name, price, positive_reviews,
  negative_reviews FROM {_LAST}) WHERE rank <= 20""",
)

CLUSTER_SCATTER_SQL = _lloyd_tail(
    _F3, 4, 20,
    f"""SELECT prediction, rank, 'Cluster ' || (prediction + 1) AS cluster_label, appID,
  round_even(price / 100, 2) AS x, positive_reviews::DOUBLE AS y FROM (
  SELECT c AS prediction, row_number() OVER (PARTITION BY c ORDER BY appID, price, positive_reviews,
    negative_reviews, name NULLS FIRST)::INTEGER AS rank, * FROM {_LAST}) WHERE rank <= 20""",
)

CLUSTER_PROFILES_SQL = _lloyd_tail(
    _F3, 4, 20,
    f"""SELECT c AS prediction, 'Cluster ' || (c + 1) AS cluster_label, count(*) AS size,
  count(*) FILTER (WHERE price = 0) AS free_items, min(price) AS min_price, max(price) AS max_price,
  avg(price) / 100 AS avg_price_dollars, avg(positive_reviews) AS avg_positive,
  avg(negative_reviews) AS avg_negative FROM {_LAST} GROUP BY c""",
)

CLUSTER_YEAR_MIX_SQL = _lloyd_tail(
    _F3, 4, 20,
    f"SELECT c AS prediction, {YEAR} AS year, count(*) AS n FROM {_LAST} WHERE {YEAR} IS NOT NULL GROUP BY ALL",
)

KMEANS_CENTRES_SQL = _lloyd_tail(
    _F3, 4, 20,
    f"""SELECT c.c AS prediction, c.g0 AS c_price, c.g1 AS c_positive, c.g2 AS c_negative,
  count(a.appID) AS size,
  coalesce(sum((a.f0 - c.g0) * (a.f0 - c.g0) + (a.f1 - c.g1) * (a.f1 - c.g1) + (a.f2 - c.g2) * (a.f2 - c.g2)), 0) AS cost
FROM c20 c LEFT JOIN {_LAST} a ON a.c = c.c GROUP BY ALL""",
)

STRING_COLUMNS = [c for c in CATALOG_COLUMNS_SQL.split(", ")
                   if c not in ("appID", "positive_reviews", "negative_reviews", "price")]

CATALOG_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\n\\x0B\\f\\r]*')) AS blanks" if c in STRING_COLUMNS
       else "0 AS blanks")
    + " FROM apps"
    for i, c in enumerate(CATALOG_COLUMNS_SQL.split(", "))
)

CATALOG_WRITE_BY_YEAR_SQL = f"SELECT year, count(*) AS rows FROM (SELECT {YEAR} AS year FROM apps) GROUP BY year"

STREAM_DAILY_UPDATE_COUNTS_SQL = f"""SELECT appID, {_DAY} AS day, count(DISTINCT update_id) AS updates,
  max(observed_at) AS last_observed_at FROM app_updates GROUP BY ALL"""

_SAMPLE = f"""SELECT * FROM (SELECT c AS prediction, row_number() OVER (PARTITION BY c ORDER BY appID, price,
  positive_reviews, negative_reviews, name NULLS FIRST)::INTEGER AS rank, appID, name, price, positive_reviews,
  negative_reviews FROM {_LAST}) WHERE rank <= 20"""

POINT_INDEX_SQL = _lloyd_tail(
    _F3, 4, 20,
    f"""SELECT price::DOUBLE AS x, positive_reviews::DOUBLE AS y,
  list({{'prediction': prediction, 'appID': appID, 'name': name}} ORDER BY prediction, appID, name NULLS FIRST) AS members,
  count(*)::INTEGER AS n FROM ({_SAMPLE}) GROUP BY price, positive_reviews""",
)

POINT_REPRESENTATIVE_SQL = _lloyd_tail(
    _F3, 4, 20,
    f"""SELECT x, y, prediction, appID, name FROM (SELECT price::DOUBLE AS x, positive_reviews::DOUBLE AS y,
  prediction, appID, name, row_number() OVER (PARTITION BY price, positive_reviews
  ORDER BY prediction, appID, name NULLS FIRST) AS rn FROM ({_SAMPLE})) WHERE rn = 1""",
)

POINT_INDEX_1D_SQL = _lloyd_tail(
    ["price"], 4, 20,
    f"""SELECT price::DOUBLE AS x, price::DOUBLE AS y,
  list({{'prediction': prediction, 'appID': appID, 'name': name}} ORDER BY prediction, appID, name NULLS FIRST) AS members,
  count(*)::INTEGER AS n FROM (SELECT * FROM (SELECT c AS prediction, row_number() OVER (PARTITION BY c
  ORDER BY appID, price, name NULLS FIRST) AS rank, appID, name, price FROM {_LAST}) WHERE rank <= 20)
GROUP BY price""",
)

def _merged_cte() -> str:
    # The merge statement is a WITH query; wrap it whole as one CTE body.
    return f"merged AS MATERIALIZED (SELECT * FROM ({CATALOG_APPLY_UPDATES_SQL}))"


KMEANS_REFIT_AFTER_UPDATES_SQL = lloyd_sql(_F3, 4, 20, source="merged", prelude=_merged_cte()) + (
    f"\nSELECT appID, price, positive_reviews, negative_reviews, c AS prediction FROM {_LAST}"
)

KMEANS_ASSIGN_UPDATES_SQL = lloyd_sql(_F3, 4, 20, prelude=_merged_cte()) + """,
m AS (SELECT appID, price::DOUBLE AS f0, positive_reviews::DOUBLE AS f1, negative_reviews::DOUBLE AS f2 FROM merged
      WHERE price IS NOT NULL AND positive_reviews IS NOT NULL AND negative_reviews IS NOT NULL),
d AS (SELECT m.appID, c.c, (m.f0 - c.g0) * (m.f0 - c.g0) + (m.f1 - c.g1) * (m.f1 - c.g1) + (m.f2 - c.g2) * (m.f2 - c.g2) AS d
      FROM m, c20 c)
SELECT appID, c AS prediction, sqrt(d) AS distance FROM (
  SELECT *, row_number() OVER (PARTITION BY appID ORDER BY d, c) AS rn FROM d) WHERE rn = 1"""

_KNOWN = "[" + ", ".join(f"'{c}'" for c in CATALOG_COLUMNS_SQL.split(", ")) + ", '*']"

HOVER_BAD_SELECTIONS_SQL = f"""SELECT event_id, unknown FROM (SELECT event_id,
  list_filter(list_filter(selection, lambda x: NOT list_contains({_KNOWN}, x)),
              lambda x, i: NOT list_contains(list_filter(selection, lambda y: NOT list_contains({_KNOWN}, y))[1:i-1], x)) AS unknown
  FROM hover_events) WHERE len(unknown) > 0"""

_VALUE_MAP = "map([" + ", ".join(f"'{c}'" for c in CATALOG_COLUMNS_SQL.split(", ")) + "], [" + ", ".join(
    f"{c}::VARCHAR" for c in CATALOG_COLUMNS_SQL.split(", ")) + "])"

HOVER_DRILLDOWN_SQL = f"""WITH {_ITEMS},
pp AS (SELECT p.xa, p.ya, p.xv, p.yv, count(DISTINCT appID) AS items, min(appID) AS app_id FROM pts GROUP BY ALL),
r AS (SELECT req.event_id, coalesce(req.selection, []::VARCHAR[]) AS sel, pp.items, pp.app_id,
        len(list_filter(coalesce(req.selection, []::VARCHAR[]), lambda x: NOT list_contains({_KNOWN}, x))) > 0 AS bad
      FROM req LEFT JOIN pp ON pp.xa = req.x_axis AND pp.ya = req.y_axis AND pp.xv = req.px AND pp.yv = req.py),
lab AS (SELECT list(label ORDER BY position) AS labels, list(column_name ORDER BY position) AS cols FROM column_labels),
vals AS (SELECT appID, {_VALUE_MAP} AS m FROM apps),
t AS (SELECT r.event_id, min(CASE
        WHEN len(r.sel) = 0 THEN 'AppID: ' || coalesce(m['appID'], 'None') || chr(10) || 'Name: ' || coalesce(m['name'], 'None')
        WHEN list_contains(r.sel, '*') THEN array_to_string(list_transform(lab.cols, lambda c, i: lab.labels[i] || ': ' || coalesce(m[c], 'None')), chr(10))
        ELSE array_to_string(list_transform(list_filter(r.sel, lambda x, i: NOT list_contains(r.sel[1:i-1], x)),
                                            lambda n: n || ': ' || coalesce(m[n], 'None')), chr(10)) END) AS label
      FROM r JOIN vals ON vals.appID = r.app_id, lab WHERE NOT r.bad GROUP BY r.event_id)
SELECT r.event_id, r.app_id, coalesce(r.items, 0) AS items, t.label FROM r LEFT JOIN t USING (event_id)"""

def _sweep_one(k: int) -> str:
    body = lloyd_sql(_F3, k, 20) + f"""
SELECT {k} AS k, (SELECT count(*) FROM c0)::INTEGER AS clusters,
  sum((a.f0 - c.g0) * (a.f0 - c.g0) + (a.f1 - c.g1) * (a.f1 - c.g1) + (a.f2 - c.g2) * (a.f2 - c.g2)) AS cost
FROM {_LAST} a JOIN c20 c ON a.c = c.c"""
    return f"SELECT * FROM ({body})"


KMEANS_K_SWEEP_SQL = "\nUNION ALL\n".join(_sweep_one(k) for k in range(2, 8))

CATALOG_ENTRY_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS output, count(*) AS rows FROM ({sql})"
    for name, sql in [
        ("release_trend", RELEASE_TREND_SQL),
        ("trend_line", TREND_LINE_SQL),
        ("kmeans_clusters_lloyd", KMEANS_CLUSTERS_LLOYD_SQL),
        ("cluster_scatter", CLUSTER_SCATTER_SQL),
        ("point_index", POINT_INDEX_SQL),
    ]
)

SELECT_ALL_SQL = "SELECT " + ", ".join(
    f'{c} AS "{DISPLAY_LABELS[c]}"' for c in CATALOG_COLUMNS_SQL.split(", ")
) + " FROM apps"

RECORD_LABEL_SQL = "SELECT appID, 'AppID: ' || appID || chr(10) || 'Name: ' || coalesce(name, 'None') AS label FROM apps"

YEARLY_COUNTS_SQL = f"""WITH {_series('apps')}
SELECT year, n FROM s"""

LINEAR_FIT_SQL = f"""WITH {_series('apps')}
SELECT slope, intercept FROM f"""

CENTS_TO_DOLLARS_SQL = "SELECT appID, price, round_even(price / 100, 2) AS price_dollars FROM apps"

DOLLARS_TO_CENTS_SQL = "SELECT event_id, x, round_even(x * 100, 0)::BIGINT AS x_cents FROM hover_events WHERE x_axis = 'price'"

FEATURE_VECTOR_SQL = """SELECT appID, price::DOUBLE AS f0, positive_reviews::DOUBLE AS f1, negative_reviews::DOUBLE AS f2
FROM apps WHERE price IS NOT NULL AND positive_reviews IS NOT NULL AND negative_reviews IS NOT NULL"""

SALE_PERIODS_SQL = f"""WITH u AS (SELECT DISTINCT update_id, appID, observed_at, discount FROM app_updates
  WHERE {VALID_OP} AND lower(trim(op)) = 'upsert' AND discount IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(discount) OVER w IS DISTINCT FROM discount THEN 1 ELSE 0 END AS starts FROM u
      WINDOW w AS (PARTITION BY appID ORDER BY observed_at, update_id)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY appID ORDER BY observed_at, update_id ROWS UNBOUNDED PRECEDING) AS run_no FROM f),
g AS (SELECT appID, run_no::INTEGER AS run_no, any_value(discount) AS discount, min(observed_at) AS valid_from,
      count(*) AS updates FROM r GROUP BY appID, run_no),
h AS (SELECT *, lead(valid_from) OVER (PARTITION BY appID ORDER BY run_no) AS valid_to FROM g)
SELECT appID, run_no AS period_no, discount, valid_from, valid_to, updates FROM h WHERE discount > 0"""

_PAIRS = [(a, b) for a in _F3 for b in _F3]

POINT_LOOKUP_SQL = _lloyd_tail(
    _F3, 4, 20,
    f""", smp AS ({_SAMPLE}),
sp AS (SELECT prediction, appID, name, unnest([""" + ", ".join(
        f"{{'xa': '{a}', 'ya': '{b}', 'xv': {a}::DOUBLE, 'yv': {b}::DOUBLE}}" for a, b in _PAIRS
    ) + f"""]) AS p FROM smp),
idx AS (SELECT p.xa, p.ya, p.xv, p.yv,
  list({{'prediction': prediction, 'appID': appID, 'name': name}} ORDER BY prediction, appID, name NULLS FIRST) AS members
  FROM sp WHERE p.xv IS NOT NULL AND p.yv IS NOT NULL GROUP BY ALL),
req AS (SELECT event_id, x_axis, y_axis,
  CASE WHEN x_axis = 'price' THEN round_even(x * 100, 0) ELSE x END AS px,
  CASE WHEN y_axis = 'price' THEN round_even(y * 100, 0) ELSE y END AS py FROM hover_events)
SELECT req.event_id, req.x_axis, req.y_axis, idx.members, len(idx.members)::INTEGER AS n
FROM req JOIN idx ON idx.xa = req.x_axis AND idx.ya = req.y_axis AND idx.xv = req.px AND idx.yv = req.py""",
)

CLUSTER_LEGEND_SQL = _lloyd_tail(
    _F3, 4, 20,
    f"""SELECT c AS prediction, 'Cluster ' || (c + 1) AS cluster_label, count(*) AS size,
  least(count(*), 20) AS drawn FROM {_LAST} GROUP BY c""",
)

JOB_SQL: dict[str, str] = {
    "release_year": RELEASE_YEAR_SQL,
    "year_bounds": YEAR_BOUNDS_SQL,
    "count_in_year": COUNT_IN_YEAR_SQL,
    "release_trend": RELEASE_TREND_SQL,
    "trend_fit": TREND_FIT_SQL,
    "trend_line": TREND_LINE_SQL,
    "trend_residuals": TREND_RESIDUALS_SQL,
    "trend_point_labels": TREND_POINT_LABELS_SQL,
    "yearly_distinct_apps": YEARLY_DISTINCT_APPS_SQL,
    "trend_by_developer": TREND_BY_DEVELOPER_SQL,
    "trend_by_genre": TREND_BY_GENRE_SQL,
    "trend_by_type": TREND_BY_TYPE_SQL,
    "undated_release_dates": UNDATED_RELEASE_DATES_SQL,
    "column_report": COLUMN_REPORT_SQL,
    "lookup_by_id": LOOKUP_BY_ID_SQL,
    "catalog_dedupe": CATALOG_DEDUPE_SQL,
    "duplicate_apps": DUPLICATE_APPS_SQL,
    "preview": PREVIEW_SQL,
    "crowded_points": CROWDED_POINTS_SQL,
    "cluster_input": CLUSTER_INPUT_SQL,
    "updates_dedupe": UPDATES_DEDUPE_SQL,
    "updates_quarantine": UPDATES_QUARANTINE_SQL,
    "daily_ccu_peaks": DAILY_CCU_PEAKS_SQL,
    "top_updated_apps": TOP_UPDATED_APPS_SQL,
    "new_apps_from_updates": NEW_APPS_FROM_UPDATES_SQL,
    "late_updates": LATE_UPDATES_SQL,
    "price_history": PRICE_HISTORY_SQL,
    "catalog_apply_updates": CATALOG_APPLY_UPDATES_SQL,
    "catalog_as_of": CATALOG_AS_OF_SQL,
    "catalog_trend_after_updates": CATALOG_TREND_AFTER_UPDATES_SQL,
    "catalog_change_summary": CATALOG_CHANGE_SUMMARY_SQL,
    "hover_point_items": HOVER_POINT_ITEMS_SQL,
    "kmeans_clusters_lloyd": KMEANS_CLUSTERS_LLOYD_SQL,
    "kmeans_reviews_only": KMEANS_REVIEWS_ONLY_SQL,
    "cluster_members": CLUSTER_MEMBERS_SQL,
    "cluster_report": CLUSTER_REPORT_SQL,
    "cluster_scatter": CLUSTER_SCATTER_SQL,
    "cluster_profiles": CLUSTER_PROFILES_SQL,
    "cluster_year_mix": CLUSTER_YEAR_MIX_SQL,
    "kmeans_centres": KMEANS_CENTRES_SQL,
    "catalog_quality_report": CATALOG_QUALITY_REPORT_SQL,
    "catalog_write_by_year": CATALOG_WRITE_BY_YEAR_SQL,
    "stream_daily_update_counts": STREAM_DAILY_UPDATE_COUNTS_SQL,
    "catalog_updates_stream": CATALOG_APPLY_UPDATES_SQL,
    "stream_release_trend": CATALOG_TREND_AFTER_UPDATES_SQL,
    "point_index": POINT_INDEX_SQL,
    "point_representative": POINT_REPRESENTATIVE_SQL,
    "point_index_1d": POINT_INDEX_1D_SQL,
    "kmeans_refit_after_updates": KMEANS_REFIT_AFTER_UPDATES_SQL,
    "kmeans_assign_updates": KMEANS_ASSIGN_UPDATES_SQL,
    "hover_bad_selections": HOVER_BAD_SELECTIONS_SQL,
    "hover_drilldown": HOVER_DRILLDOWN_SQL,
    "stream_hover_drilldown": HOVER_DRILLDOWN_SQL,
    "kmeans_k_sweep": KMEANS_K_SWEEP_SQL,
    "catalog_entry_run": CATALOG_ENTRY_RUN_SQL,
    "select_all": SELECT_ALL_SQL,
    "cluster_legend": CLUSTER_LEGEND_SQL,
    "point_lookup": POINT_LOOKUP_SQL,
    "sale_periods": SALE_PERIODS_SQL,
    "record_label": RECORD_LABEL_SQL,
    "yearly_counts": YEARLY_COUNTS_SQL,
    "linear_fit": LINEAR_FIT_SQL,
    "cents_to_dollars": CENTS_TO_DOLLARS_SQL,
    "dollars_to_cents": DOLLARS_TO_CENTS_SQL,
    "feature_vector": FEATURE_VECTOR_SQL,
}
