"""Small catalogs built by the tests. All names and values are made up."""

from __future__ import annotations

from shelfspark.schema import CATALOG_COLUMNS, CATALOG_SCHEMA

# Three well separated groups, a shared point, a year gap, nulls and a bad date.
SMALL = [
    # appID, name, price, positive_reviews, negative_reviews, release_date
    (10, "Alpha", 0, 10, 2, "2018/3/1"),
    (20, "Beta", 0, 10, 5, "2020/1/15"),
    (30, "Gamma", 99, 16, 2, "2020/7/4"),
    (40, "A Very Long Title Indeed", 1999, 500, 40, "2021/2/2"),
    (50, "Epsilon", 1999, 520, 50, "2021/5/9"),
    (60, "Zeta", 2099, 480, 60, "2021/11/30"),
    (70, "Eta", 5999, 9000, 700, "2022/1/1"),
    (80, "Theta", 5999, 9100, 800, "2022/6/6"),
    (90, "Iota", 6098, 8900, 900, "2022/9/9"),
    (100, "Kappa", None, 3, 1, "2022/12/31"),
    (110, "Lambda", 499, None, 0, "coming soon"),
    (120, "Mu", 299, 4, None, None),
]


def catalog_rows(rows):
    """Full 22-column catalog rows from (id, name, price, pos, neg, date) tuples."""
    out = []
    for app_id, name, price, pos, neg, date in rows:
        values = dict.fromkeys(CATALOG_COLUMNS)
        values.update(appID=app_id, name=name, price=price, positive_reviews=pos,
                      negative_reviews=neg, release_date=date)
        out.append(tuple(values[c] for c in CATALOG_COLUMNS))
    return out


def small_catalog(spark, rows=SMALL):
    return spark.createDataFrame(catalog_rows(rows), CATALOG_SCHEMA)
