"""Reports that follow visitors from one event to the next: pages of a visit, referrers of orders, persons.

A busy session or visitor may own a large share of all events. Ordered work is therefore cut at
full hours or days: windows run inside a piece, and only one row per piece is ordered over the
whole session or visitor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.time import millis_to_date, millis_to_utc_hour
from flowlens.operators.components import connected_components
from flowlens.operators.kpis import external_page_views, valid_member

PLAIN_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def page_views_of_visits(events: DataFrame) -> DataFrame:
    """Every view of a page once: ``event_date``, ``u_sd``, ``s_time``, ``p_url``."""
    views = events.where((F.col("en") == "e_pv") & F.col("u_sd").isNotNull() & F.col("p_url").isNotNull())
    return views.select(millis_to_date(F.col("s_time")).alias("event_date"), "u_sd", "s_time", "p_url").distinct()


def page_report(views: DataFrame) -> DataFrame:
    """Per day and page: views, sessions, visits that begin and end there, and the seconds spent.

    A visit is a session's ``page_views_of_visits`` of one day. A view lasts until the visit's next
    one, in whole seconds; the last one adds none. ``views`` is read twice.
    """
    views = views.withColumn("_hour", millis_to_utc_hour(F.col("s_time")))
    in_hour = Window.partitionBy("event_date", "u_sd", "_hour").orderBy("s_time", "p_url")
    view = F.struct("s_time", "p_url")
    hours = views.groupBy("event_date", "u_sd", "_hour").agg(F.min(view).alias("_first"), F.max(view).alias("_last"))
    visit = Window.partitionBy("event_date", "u_sd").orderBy("_hour")
    hours = hours.withColumns({"_before": F.lag("_hour").over(visit), "_next": F.lead("_first").over(visit)["s_time"]})

    def seconds(until, since):
        return F.coalesce(F.floor((until - since) / 1000), F.lit(0)).cast("long")

    none = F.lit(0).cast("long")
    inside = views.select("event_date", "p_url", "u_sd", F.lit(1).alias("view"), none.alias("entry"), none.alias("exit"),
                          seconds(F.lead("s_time").over(in_hour), F.col("s_time")).alias("seconds"))
    firsts = hours.where("_before is null").select("event_date", "_first.p_url", "u_sd", F.lit(0), F.lit(1), F.lit(0), none)
    lasts = hours.select("event_date", "_last.p_url", "u_sd", F.lit(0), F.lit(0), F.col("_next").isNull().cast("int"),
                         seconds(F.col("_next"), F.col("_last.s_time")))
    # One row per page and session first: sessions are then counted as rows.
    sums = ("view", "entry", "exit", "seconds")
    per_session = inside.unionAll(firsts).unionAll(lasts).groupBy("event_date", "p_url", "u_sd").agg(*[F.sum(c).alias(c) for c in sums])
    return per_session.groupBy("event_date", "p_url").agg(
        F.sum("view").alias("views"), F.count("*").alias("sessions"), F.sum("entry").alias("entries"), F.sum("exit").alias("exits"),
        F.sum("seconds").alias("seconds"))


def _payments(events: DataFrame) -> DataFrame:
    """The earliest payment of each order."""
    texts = [c for name in ("u_ud", "cua", "cut") for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    paid = events.where((F.col("en") == "e_cs") & F.col("oid").isNotNull())
    return paid.groupBy("oid").agg(F.min(F.struct("s_time", *texts)).alias("p")).select("oid", "p.s_time", "p.u_ud", "p.cua", "p.cut")


def order_attribution(events: DataFrame, sources: DataFrame, own_hosts: Sequence[str]) -> DataFrame:
    """Paid orders and their value per day, currency and the referrer source that last brought the buyer.

    An order counts once, by its earliest payment, for the buyer's latest page view from another
    site up to then, on any day; without such a view ``source_id`` is NULL. Amounts that aren't
    plain decimal numbers add nothing. ``events`` is read twice.
    """
    day = millis_to_date(F.col("s_time")).alias("event_date")
    views = external_page_views(events.where(F.col("u_ud").isNotNull()), sources, own_hosts).groupBy("u_ud", "s_time").agg(
        F.min("source_id").alias("source_id"))
    payments = _payments(events)
    steps = views.select("u_ud", "s_time", day, F.lit(0).alias("pays"), "source_id").unionByName(
        payments.select("u_ud", "s_time", day, F.lit(1).alias("pays"), "oid", "cua", "cut").where("u_ud is not null"), allowMissingColumns=True)
    in_day = Window.partitionBy("u_ud", "event_date").orderBy("s_time", "pays")
    same_day = steps.withColumn("source_id", F.last("source_id", ignorenulls=True).over(in_day)).where("pays = 1")
    earlier = Window.partitionBy("u_ud").orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("u_ud", "event_date").agg(F.max_by("source_id", F.when(F.col("pays") == 0, F.col("s_time"))).alias("_latest"))
    days = days.withColumn("_earlier", F.last("_latest", ignorenulls=True).over(earlier)).select("u_ud", "event_date", "_earlier")
    credited = same_day.join(days, ["u_ud", "event_date"]).select(
        "event_date", F.coalesce("source_id", "_earlier").alias("source_id"), "cua", "cut")
    unknown_buyer = payments.where("u_ud is null").select(day, F.lit(None).cast("int").alias("source_id"), "cua", "cut")
    amount = F.when(F.col("cua").rlike(PLAIN_NUMBER), F.col("cua").try_cast("double"))
    return credited.unionAll(unknown_buyer).groupBy("event_date", "source_id", F.col("cut").alias("currency")).agg(
        F.count("*").alias("orders"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount"))


VISITOR, MEMBER = "0", "1"


def visitor_persons(events: DataFrame) -> DataFrame:
    """The person behind each visitor id: all visitors and members linked by events, directly or through others.

    ``person_id`` is the person's smallest visitor id. Visitors are marked to sort before members, so
    that the smallest node of a component is always a visitor. ``events`` is read twice.
    """
    seen = events.where(F.col("u_ud").isNotNull()).select("u_ud", valid_member(F.col("u_mid")).alias("_member"))
    links = seen.where("_member is not null").distinct().select(
        F.concat(F.lit(VISITOR), "u_ud").alias("a"), F.concat(F.lit(MEMBER), "_member").alias("b"))
    nodes = connected_components(links).select(
        F.substring("component", 2, 2**31 - 1).alias("person_id"), F.substring("node", 2, 2**31 - 1).alias("u_ud"), F.col("node").startswith(VISITOR).alias("_visits"))
    sizes = nodes.groupBy("person_id").agg(F.count_if("_visits").alias("visitors"), F.count_if(~F.col("_visits")).alias("members"))
    linked = nodes.where("_visits").select("u_ud", "person_id").join(sizes, "person_id")
    return seen.select("u_ud").distinct().join(linked, "u_ud", "left").select(
        "u_ud", F.coalesce("person_id", "u_ud").alias("person_id"), F.coalesce("visitors", F.lit(1)).alias("visitors"),
        F.coalesce("members", F.lit(0)).alias("members"))
