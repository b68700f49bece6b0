"""Apps whose names are equal or one typing slip apart.

No two names are compared. Names of one length that differ in a single character
are equal once it is taken out, so they meet under the key (place, rest). A name
with one character less equals what is left of the longer one. Both are plain
aggregations and lookups by key, linear in the length of all names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.catalog import dedupe
from shelfspark.schema import ID
from shelfspark.session import checkpoint_root


def name_matches(catalog: DataFrame) -> DataFrame:
    """Per app with a near namesake: how many other apps have the same name, how many
    one that is a character inserted, deleted or replaced away, and the smallest id
    among the first of these, or else the second.

    Names are compared in lower case without outer spaces. Apps without a name are
    left out. Of an app's several rows the one that `dedupe` chooses counts.
    """
    checkpoint_root(catalog.sparkSession)
    named = dedupe(catalog).select(ID, F.trim(F.lower("name")).alias("_name")).where("_name != ''")
    # Long names are represented by their digests.
    apps = named.select(ID, F.md5("_name").alias("_key"), "_name").checkpoint()
    own = apps.groupBy("_key").agg(F.count("*").alias("_n"), F.min(ID).alias("_first"), F.first("_name").alias("_name"))
    place = F.explode(F.sequence(F.lit(1), F.char_length("_name")))
    rest = F.md5(F.concat(F.expr("substring(_name, 1, _place - 1)"), F.expr("substring(_name, _place + 1)")))
    shorter = own.withColumn("_place", place).select("_key", "_n", "_first", "_place", rest.alias("_rest")).checkpoint()

    # At most one name a character of the alphabet shares a place and a rest.
    group = Window.partitionBy("_place", "_rest")
    by_id = group.orderBy("_first")
    replaced = shorter.select(
        "_key", (F.sum("_n").over(group) - F.col("_n")).alias("_near"),
        F.coalesce(F.when(F.row_number().over(by_id) > 1, F.min("_first").over(group)), F.lead("_first").over(by_id)).alias("_match"))
    # Taking out either of two equal neighbours leaves the same rest, which counts once.
    cut = shorter.select("_key", "_n", "_first", "_rest").distinct()
    names = apps.groupBy("_key").agg(F.count("*").alias("_near"), F.min(ID).alias("_match"))
    deleted = cut.select("_key", "_rest").join(names.withColumnRenamed("_key", "_rest"), "_rest").select("_key", "_near", "_match")
    inserted = cut.groupBy(F.col("_rest").alias("_key")).agg(F.sum("_n").alias("_near"), F.min("_first").alias("_match"))
    inserted = inserted.join(names.select("_key"), "_key", "left_semi")
    near = replaced.where("_near > 0").unionByName(deleted).unionByName(inserted).groupBy("_key").agg(
        F.sum("_near").alias("near_name"), F.min("_match").alias("_near_id"))

    found = own.drop("_name").join(near, "_key", "left").where("_n > 1 or near_name > 0")
    # The smallest other id: for the first app itself that is the second smallest.
    second = apps.join(own.select("_key", "_first"), "_key").where(F.col(ID) > F.col("_first")).groupBy("_key").agg(F.min(ID).alias("_second"))
    found = found.join(second, "_key", "left")
    same = F.when(F.col(ID) == F.col("_first"), F.col("_second")).otherwise(F.col("_first"))
    return apps.select(ID, "_key").join(found, "_key").select(
        ID, (F.col("_n") - 1).alias("same_name"), F.coalesce("near_name", F.lit(0)).alias("near_name"),
        F.when(F.col("_n") > 1, same).otherwise(F.col("_near_id")).alias("match_id"))
