"""One name for every spelling of a city, whatever its accents, punctuation or a typing error."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from bazaar.operators.components import components

#: Shorter names are never taken for misspelt ones.
MIN_LENGTH = 5


@F.pandas_udf(StringType())
def _decomposed(text: pd.Series) -> pd.Series:
    """Canonical Unicode decomposition, which Spark has no function for; it runs once per distinct city."""
    return text.map(lambda t: unicodedata.normalize("NFD", t))


def one_edit_links(names: DataFrame) -> DataFrame:
    """Links (a, b) that connect all names (node, area, plain) of an area that one inserted, deleted or replaced character turns into each other.

    Leaving out each character of a name in turn gives its variants. Names that are equal without the same character differ
    by a replacement, so each is linked with the smallest of them; a variant that is itself a name differs by an insertion.
    No two names are compared that don't share a variant.
    """
    names = names.where(F.length("plain") >= MIN_LENGTH)
    cut = F.transform(F.sequence(F.lit(1), F.length("plain")), lambda i: F.xxhash64(
        F.coalesce("area", F.lit("-")), F.concat(F.substring("plain", F.lit(1), i - 1), F.substring("plain", i + 1, F.length("plain")))))
    variants = names.select("node", F.length("plain").alias("size"), F.posexplode(cut).alias("at", "variant"))
    same = variants.groupBy("size", "at", "variant").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    replaced = variants.join(same, ["size", "at", "variant"]).select(F.col("node").alias("a"), "b")
    whole = names.select(F.col("node").alias("b"), F.xxhash64(F.coalesce("area", F.lit("-")), "plain").alias("variant"))
    return replaced.union(variants.join(whole, "variant").select(F.col("node").alias("a"), "b")).where("a != b").distinct()


def city_spelling_groups(stg_customers: DataFrame) -> DataFrame:
    """Each spelling of a city in a state with its customer rows and the commonest spelling of its group.

    Spellings belong together if they have the same letters and digits without accents, or if those are one
    typing error apart, also through a third spelling. Rows without a city are left out; a missing state is a state of its own.
    """
    cities = (stg_customers.where("customer_city not in ('', 'none')").groupBy("customer_state", "customer_city")
              .agg(F.count(F.lit(1)).alias("n_customers")))
    plain = F.regexp_replace(_decomposed("customer_city"), r"[^\p{L}\p{Nd}]", "")
    # The plain form holds no bar, so a missing state differs from an empty one.
    named = (cities.withColumn("plain", plain).withColumn("node", F.concat_ws("|", "plain", "customer_state")).checkpoint())
    links = one_edit_links(named.select("node", F.col("customer_state").alias("area"), "plain").distinct())
    grouped = named.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    standard = grouped.groupBy("root").agg(F.min(F.struct((-F.col("n_customers")).alias("n"), F.col("customer_city").alias("city"))).alias("best"))
    return grouped.join(standard, "root").select("customer_state", "customer_city", F.col("best.city").alias("standard_city"), "n_customers")
