"""URL filtering against dated block lists, as they stood when each page was fetched.

List entries say from which day a domain is listed or no longer listed. They become intervals
of validity, and an as-of join finds the intervals that cover a capture's day. Captures are first
reduced to distinct hosts and days, so a host with many captures joins once a day.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from bazaar.llm.storage import Workspace
from bazaar.operators.joins import join_totals


def host_of(url: Column | str) -> Column:
    """Lower-case host of an absolute URL, without user, port and closing dots; NULL if it has none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]*)", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (list, domain, day, listed) into intervals: (list, domain, valid_from, valid_to).

    An entry holds until the next one for its list and domain; the last holds for good (valid_to
    is NULL). If entries of one day contradict each other, the domain is listed. Entries without
    a domain, day or direction are ignored.
    """
    by_day = (entries.select("list", F.regexp_replace(F.lower("domain"), r"^\.+|\.+$", "").alias("domain"), "day", "listed")
              .where("domain != '' and day is not null and listed is not null")
              .groupBy("list", "domain", "day").agg(F.bool_or("listed").alias("listed")))
    next_day = F.lead("day").over(Window.partitionBy("list", "domain").orderBy("day"))
    return (by_day.withColumn("valid_to", next_day).where("listed")
            .select("list", "domain", F.col("day").alias("valid_from"), "valid_to"))


def check_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add to captures (url, fetched_on and any other columns) how the lists judged them on that day.

    The struct column ``verdict`` has blocked, and blocked_by with the names of the lists, sorted and distinct; an
    input column of that name is replaced, and no other is touched. An entry covers its domain and all subdomains. Captures without a
    host or day are not blocked; repeated rows stay.
    """
    work = Workspace(captures.sparkSession, "url-lists")
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    keyed = captures.select(F.struct("*").alias("capture"), F.struct(host_of("url").alias("host"), F.col("fetched_on").alias("day")).alias("host_and_day"))
    hosts = (keyed.select("host_and_day.*").where("host is not null and day is not null").distinct().withColumn("domain", F.explode(domains)))
    # Most hosts end in one of a few domains, so the days and lists of a domain go to its hosts, not the hosts to the domain.
    listed = work.store(hosts.groupBy("domain").agg(F.count("*").alias("n")).join(
        listed_intervals(entries).groupBy("domain").agg(F.collect_list(F.struct("list", "valid_from", "valid_to")).alias("intervals")), "domain"))
    active = F.filter("intervals", lambda x: (F.col("day") >= x.valid_from) & (x.valid_to.isNull() | (F.col("day") < x.valid_to)))
    found = work.store(join_totals(hosts, listed, "domain", "n").select(F.struct("host", "day").alias("host_and_day"), F.explode(active).alias("hit"))
                       .groupBy("host_and_day").agg(F.sort_array(F.collect_set("hit.list")).alias("lists")))
    verdict = F.struct(F.col("lists").isNotNull().alias("blocked"), F.coalesce("lists", F.array().cast("array<string>")).alias("blocked_by"))
    return (keyed.join(found, "host_and_day", "left").withColumn("verdict", verdict)
            .select(*[F.col(f"capture.`{x}`") for x in captures.columns if x != "verdict"], "verdict"))
