"""Yearly release counts and their straight-line trend.

The least-squares line over consecutive years with zero-filled gaps has a
closed form in four per-group sums, so fits need one aggregation and never
materialise the empty years:

    m = last - first + 1 points at x = first .. last, counts n_x (0 when empty)
    N = sum n_x,  S = sum x * n_x  (= the sum of every row's year)
    slope     = 6 * (2S - (first + last) * N) / (m * (m^2 - 1))
    intercept = N / m - slope * (first + last) / 2

The numerator is an exact 64-bit integer, so the slope is as exact as one
double division. With fewer than two years both are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.columns import release_year

# Years the trend line is drawn over and how many points it is sampled at.
LINE_START, LINE_STOP, LINE_POINTS = 1997, 2023, 100


def with_year(df: DataFrame, date_col: str = "release_date", out: str = "year") -> DataFrame:
    """Add the integer release year derived from a free-form date column."""
    return df.withColumn(out, release_year(date_col))


def dated_years(df: DataFrame, date_col: str = "release_date") -> DataFrame:
    """One `year` row per input row that has a release year."""
    return df.select(release_year(date_col).alias("year")).where(F.col("year").isNotNull())


def year_bounds(df: DataFrame, date_col: str = "release_date") -> DataFrame:
    """min_year, max_year over all rows; both null when no row has a year."""
    y = release_year(date_col)
    return df.agg(F.min(y).alias("min_year"), F.max(y).alias("max_year"))


def count_in_year(df: DataFrame, year: int, date_col: str = "release_date") -> DataFrame:
    """One row: the year and how many rows carry it (rows, not distinct apps)."""
    return df.agg(
        F.lit(int(year)).cast("int").alias("year"),
        F.count_if(release_year(date_col) == F.lit(int(year))).alias("n"),
    )


def _fit_columns(first: Column, last: Column, total: Column, year_sum: Column) -> list[Column]:
    m = (last - first + 1).cast("double")
    centred = year_sum * 2 - (first + last).cast("bigint") * total
    slope = F.when(
        last > first, F.lit(6.0) * centred.cast("double") / (m * (m * m - 1.0))
    )
    intercept = F.when(
        last > first, total.cast("double") / m - slope * (first + last).cast("double") / 2.0
    )
    return [slope.alias("slope"), intercept.alias("intercept")]


def yearly_counts(years: DataFrame, year_col: str = "year") -> DataFrame:
    """Rows per year of a frame of years: (year, n), null years ignored."""
    return (
        years.where(F.col(year_col).isNotNull())
        .groupBy(F.col(year_col).cast("int").alias("year"))
        .agg(F.count("*").alias("n"))
    )


def fit_counts(counts: DataFrame) -> DataFrame:
    """One row: first_year, last_year, years, slope, intercept of (year, n) counts."""
    stats = counts.agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("n").alias("_total"),
        F.sum(F.col("year").cast("bigint") * F.col("n")).alias("_year_sum"),
    )
    first, last = F.col("first_year"), F.col("last_year")
    return stats.select(
        "first_year",
        "last_year",
        F.coalesce(last - first + 1, F.lit(0)).cast("int").alias("years"),
        *_fit_columns(first, last, F.col("_total"), F.col("_year_sum")),
    )


def series(counts: DataFrame) -> DataFrame:
    """Zero-filled yearly series with its fit: year, n, slope, intercept.

    The year range is generated from the one-row fit, so the only join is the
    lookup of each year's count; both sides hold at most one row per year.
    """
    fit = fit_counts(counts)
    years = fit.select(
        F.explode(F.sequence("first_year", "last_year")).alias("year"), "slope", "intercept"
    )
    return years.join(counts, "year", "left").select(
        "year", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"), "slope", "intercept"
    )


def release_trend(df: DataFrame, date_col: str = "release_date") -> DataFrame:
    """Rows per release year from the first to the last year, and the fitted line."""
    s = series(yearly_counts(dated_years(df, date_col)))
    fitted = F.col("slope") * F.col("year") + F.col("intercept")
    return s.select("year", "n", fitted.alias("fitted"))


def trend_fit(df: DataFrame, date_col: str = "release_date") -> DataFrame:
    """One row: slope, intercept and the number of years of the zero-filled series."""
    return fit_counts(yearly_counts(dated_years(df, date_col))).select(
        "slope", "intercept", "years"
    )


def trend_line(fit: DataFrame, start: float = LINE_START, stop: float = LINE_STOP,
               num: int = LINE_POINTS) -> DataFrame:
    """The line of a one-row fit sampled at num evenly spaced x from start to stop."""
    points = fit.select(F.explode(F.sequence(F.lit(0), F.lit(num - 1))).alias("i"), "slope", "intercept")
    i = F.col("i").cast("double")
    x = F.lit(float(start)) + i * F.lit(float(stop - start)) / F.lit(float(max(num - 1, 1)))
    return points.select(
        F.col("i").cast("int").alias("i"),
        x.alias("x"),
        (F.col("slope") * x + F.col("intercept")).alias("y"),
    )


def trend_residuals(df: DataFrame, date_col: str = "release_date") -> DataFrame:
    """Each year's count, the fitted value and count minus fitted."""
    s = series(yearly_counts(dated_years(df, date_col)))
    fitted = F.col("slope") * F.col("year") + F.col("intercept")
    return s.select("year", "n", fitted.alias("fitted"), (F.col("n") - fitted).alias("residual"))


def trend_point_labels(df: DataFrame, date_col: str = "release_date") -> DataFrame:
    """Hover text of each point of the yearly chart."""
    s = series(yearly_counts(dated_years(df, date_col)))
    label = F.concat(
        F.lit("Year: "), F.col("year").cast("string"), F.lit("\n"),
        F.lit("Games Published: "), F.col("n").cast("string"),
    )
    return s.select("year", "n", label.alias("label"))


def yearly_distinct_apps(df: DataFrame, id_col: str = "appID",
                         date_col: str = "release_date") -> DataFrame:
    """Distinct apps and rows per release year, zero-filled from first to last year."""
    dated = df.select(id_col, release_year(date_col).alias("year")).where(F.col("year").isNotNull())
    per_app = dated.groupBy("year", id_col).agg(F.count("*").alias("rows"))
    per_year = per_app.groupBy("year").agg(F.count("*").alias("apps"), F.sum("rows").alias("rows"))
    bounds = per_year.agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    years = bounds.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    zero = F.lit(0).cast("bigint")
    return years.join(per_year, "year", "left").select(
        "year", F.coalesce("apps", zero).alias("apps"), F.coalesce("rows", zero).alias("rows")
    )


def group_trends(labelled: DataFrame, group_col: str) -> DataFrame:
    """Per group of (group, year) rows: first_year, last_year, releases and slope.

    The slope is the least-squares slope of the group's yearly row counts over
    its own first..last years, empty years counted as zero. One aggregation,
    combined map-side, so a group holding most rows costs no more than others.
    """
    stats = labelled.groupBy(group_col).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("*").alias("releases"),
        F.sum(F.col("year").cast("bigint")).alias("_year_sum"),
    )
    first, last = F.col("first_year"), F.col("last_year")
    slope = _fit_columns(first, last, F.col("releases"), F.col("_year_sum"))[0]
    return stats.select(group_col, "first_year", "last_year", "releases", slope)


def trend_by_developer(df: DataFrame, date_col: str = "release_date") -> DataFrame:
    """Release trend per developer (outer spaces removed, taken whole)."""
    dev = F.trim(F.col("developer"))
    labelled = df.select(dev.alias("developer"), release_year(date_col).alias("year")).where(
        F.col("year").isNotNull() & F.col("developer").isNotNull() & (F.col("developer") != "")
    )
    return group_trends(labelled, "developer")


def split_list(c: Column | str, sep: str = ",") -> Column:
    """Distinct non-empty items of a separated list, each with outer spaces removed."""
    c = F.col(c) if isinstance(c, str) else c
    items = F.transform(F.split(c, sep), lambda s: F.trim(s))
    return F.array_distinct(F.filter(items, lambda s: s != ""))


def trend_by_genre(df: DataFrame, date_col: str = "release_date") -> DataFrame:
    """Release trend per genre, each row counted once for each genre it names."""
    labelled = df.select(
        F.explode(split_list("genre")).alias("genre"), release_year(date_col).alias("year")
    ).where(F.col("year").isNotNull())
    return group_trends(labelled, "genre")


def undated_release_dates(df: DataFrame, date_col: str = "release_date") -> DataFrame:
    """Raw date texts that yield no year, with how many rows carry each."""
    return (
        df.where(release_year(date_col).isNull())
        .groupBy(F.col(date_col).alias("release_date"))
        .agg(F.count("*").alias("n"))
    )


def approx_distinct_developers_by_year(df: DataFrame, rsd: float = 0.01,
                                       date_col: str = "release_date") -> DataFrame:
    """Estimated distinct developers per release year (HyperLogLog++, rsd 1%)."""
    dev = F.trim(F.col("developer"))
    return (
        df.select(release_year(date_col).alias("year"), dev.alias("developer"))
        .where(F.col("year").isNotNull() & F.col("developer").isNotNull() & (F.col("developer") != ""))
        .groupBy("year")
        .agg(F.approx_count_distinct("developer", rsd).cast("double").alias("developers_estimate"))
    )


def trend_by_type(df: DataFrame, date_col: str = "release_date") -> DataFrame:
    """Release trend per app type, the type trimmed and lower-cased.

    Spellings such as 'Game' and ' game' are one type; null or empty types are
    left out. Shows whether DLC, demos or software grow faster than games.
    """
    kind = F.lower(F.trim(F.col("type")))
    labelled = df.select(kind.alias("type"), release_year(date_col).alias("year")).where(
        F.col("year").isNotNull() & F.col("type").isNotNull() & (F.col("type") != "")
    )
    return group_trends(labelled, "type")


MIN_PART_YEARS = 3


def _line_error(s: dict[str, Column]) -> Column:
    """Sum of squared distances from the least-squares line, from sums over its points."""
    n = F.greatest(s["k"], F.lit(1.0))
    xx, xy, yy = s["xx"] - s["x"] * s["x"] / n, s["xy"] - s["x"] * s["y"] / n, s["yy"] - s["y"] * s["y"] / n
    return F.greatest(yy - F.when(xx > 0, xy * xy / F.greatest(xx, F.lit(1e-9))).otherwise(0.0), F.lit(0.0))


def trend_break(df: DataFrame, date_col: str = "release_date") -> DataFrame:
    """The yearly series cut in two where two straight lines fit it best.

    Columns: year, n, part (1 up to the cut, 2 after it) and fitted, the line of
    that part. Each part has at least three years, so shorter series have one part.
    Of equally good cuts (within 1e-9 of the sum of squared counts) the earliest
    is taken. Every cut's error comes from running sums over the years.
    """
    years = series(yearly_counts(dated_years(df, date_col)))
    # One row a year: these windows hold the years of a calendar, whatever the number of releases.
    whole = Window.partitionBy(F.lit(0))
    until = Window.partitionBy(F.lit(0)).orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    # Centred on the mean, so that the sums of squares keep their digits.
    x, y = F.col("year") - F.avg("year").over(whole), F.col("n") - F.avg("n").over(whole)
    rows = years.select("year", "n", x.alias("_x"), y.alias("_y"))
    x, y = F.col("_x"), F.col("_y")
    terms = {"k": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    left = {name: F.sum(t).over(until) for name, t in terms.items()}
    right = {name: F.sum(t).over(whole) - left[name] for name, t in terms.items()}
    allowed = (left["k"] >= MIN_PART_YEARS) & (right["k"] >= MIN_PART_YEARS)
    rows = rows.withColumn("_error", F.when(allowed, _line_error(left) + _line_error(right)))
    slack = 1e-9 * F.sum(F.col("n").cast("double") * F.col("n")).over(whole)
    rows = rows.withColumn("_good", F.col("_error") <= F.min("_error").over(whole) + slack)
    cut = F.min(F.when(F.col("_good"), F.col("year"))).over(whole)
    rows = rows.withColumn("part", F.when(F.col("year") > cut, 2).otherwise(1))
    part = Window.partitionBy("part")
    slope, base = F.regr_slope("_y", "_x").over(part), F.regr_intercept("_y", "_x").over(part)
    return rows.select("year", "n", "part", (slope * x + base + F.col("n") - y).alias("fitted"))
