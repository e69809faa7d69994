"""Answering many logged dashboard requests in one pass over the tickets.

Rather than one scan per request, tickets are first gathered to one row per
location group, with the group's ticket counts per issue day. A group has one
code and one borough, so a request takes or leaves it as a whole, and only the
date range looks at its days. Requests are expanded to one row per selected
(code, borough) pair, using an "any" marker for an empty list; each group is
offered under its own code and borough and under the markers, so every request
finds exactly its groups through an equi-join on those keys. What the join
gives is the answer, one row per request and group, which needs no further
shuffle or grouping. The request side holds one row per request, code and
borough; it is broadcast when its counted size allows and joined by shuffle
otherwise. Every group is offered under the "any" markers, so for the shuffle
those keys are split: each group takes one of several parts, and a request that
uses a marker goes to all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.dates import given
from curbside.operators.categories import label_codes
from curbside.operators.filters import filter_geocoded
from curbside.operators.joins import BROADCAST_ROW_LIMIT, is_small
from curbside.operators.locations import count_groups
from curbside.schema import (
    ALL_YEARS_CAPTION,
    BOROUGH_NAMES,
    LOCATION_KEYS,
    NOTHING_CHOSEN_CAPTION,
    OPTION_LABEL_FALLBACK,
)
from curbside.sources.requests import PARSED_REQUESTS_CTE, parse_requests, request_filters


def _choices(values: Column) -> Column:
    """Distinct selected values as (any, value) pairs; an empty list means any value."""
    distinct = F.array_distinct(values)
    anything = F.array(F.struct(F.lit(True).alias("any"), F.lit("").alias("value")))
    chosen = F.transform(distinct, lambda v: F.struct(F.lit(False).alias("any"), v.alias("value")))
    return F.when(F.size(distinct) == F.lit(0), anything).otherwise(chosen)


# A place with more than this share of all tickets is busy. At most 1,000 places can be.
BUSY_SHARE = 0.001
# Parts into which the keys with an "any" marker are split when the join shuffles.
ANY_KEY_PARTS = 64


def _request_keys(filters: DataFrame) -> DataFrame:
    codes = filters.select("*", F.explode(_choices(F.col("violation_codes"))).alias("_c"))
    pairs = codes.select("*", F.explode(_choices(F.col("boroughs"))).alias("_b"))
    return pairs.select(
        "request_id",
        "date_filter",
        "start_day",
        "end_day",
        F.col("_c.any").alias("_any_code"),
        F.col("_c.value").alias("_code"),
        F.col("_b.any").alias("_any_boro"),
        F.col("_b.value").alias("_boro"),
    )


def _daily_counts(v: DataFrame) -> DataFrame:
    """Tickets with coordinates by day and location group; a day may have several rows, which add up.

    Counting by day bounds the list of days of a group with very many tickets,
    but takes a shuffle. So only tickets of busy places are counted; all others
    stay one row each.
    """
    # Adding zero turns minus zero into zero, so that a group shows one value.
    kept = filter_geocoded(v).withColumns({k: F.col(k) + F.lit(0.0) for k in ("latitude", "longitude")})
    place = F.xxhash64("latitude", "longitude")
    busy = place.isin(kept.select(place.alias("place")).freqItems(["place"], BUSY_SHARE).first()[0])
    counted = count_groups(kept.where(busy), ["issue_date", *LOCATION_KEYS], "rows")
    return kept.where(~busy).withColumn("rows", F.lit(1).cast("long")).unionByName(counted)


def _group_keys(v: DataFrame) -> DataFrame:
    # A window sorts a task's tickets once; grouping them into lists would hold two sorted copies.
    # A window sorts a task's tickets once; grouping them into lists would hold two sorted copies.
    by_day = Window.partitionBy(*LOCATION_KEYS).orderBy("_day")
    group = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    listed = _daily_counts(v).select(*LOCATION_KEYS, F.struct("issue_date", "rows").alias("_day")).select(
        *LOCATION_KEYS, F.collect_list("_day").over(group).alias("_days"), F.row_number().over(by_day).alias("_place")
    )
    total = F.aggregate("_days", F.lit(0).cast("long"), lambda total, day: total + day["rows"])
    groups = listed.where("_place = 1").select(*LOCATION_KEYS, total.alias("_rows"), "_days")
    variants = F.array(
        *[
            F.struct(
                F.lit(any_code).alias("_any_code"),
                (F.lit("") if any_code else F.col("violation_code")).alias("_code"),
                F.lit(any_boro).alias("_any_boro"),
                (F.lit("") if any_boro else F.col("boro")).alias("_boro"),
            )
            for any_code in (False, True)
            for any_boro in (False, True)
        ]
    )
    return groups.select("*", F.inline(variants))


def _filter_location_counts(v: DataFrame, filters: DataFrame, broadcast_rows: int) -> DataFrame:
    keys = ["_any_code", "_code", "_any_boro", "_boro"]
    offered, wanted = _group_keys(v), _request_keys(filters)
    if is_small(wanted, broadcast_rows):
        # The ticket side streams through the join in many tasks.
        matched = offered.join(F.broadcast(wanted), keys)
    else:
        split = F.col("_any_code") | F.col("_any_boro")
        part = F.pmod(F.xxhash64(*LOCATION_KEYS), F.lit(ANY_KEY_PARTS)).cast("int")
        parts = F.when(split, F.sequence(F.lit(0), F.lit(ANY_KEY_PARTS - 1))).otherwise(F.array(F.lit(0)))
        matched = offered.withColumn("_part", F.when(split, part).otherwise(F.lit(0))).join(
            wanted.withColumn("_part", F.explode(parts)), [*keys, "_part"]
        )

    def add_day(total: Column, day: Column) -> Column:
        inside = day["issue_date"].between(F.col("start_day"), F.col("end_day"))
        return total + F.when(inside, day["rows"]).otherwise(F.lit(0))

    in_range = F.aggregate("_days", F.lit(0).cast("long"), add_day)
    count = F.when(F.col("date_filter"), in_range).otherwise(F.col("_rows")).alias("violation_count")
    counts = matched.select("request_id", *LOCATION_KEYS, count).where("violation_count > 0")
    if filters.groupBy("request_id").count().where("count > 1").isEmpty():
        return counts
    # Requests logged under one id are answered together.
    return counts.groupBy("request_id", *LOCATION_KEYS).agg(F.sum("violation_count").alias("violation_count"))


def request_location_counts(
    v: DataFrame, requests: DataFrame, broadcast_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Per valid request, its location groups and ticket counts."""
    return _filter_location_counts(v, request_filters(requests), broadcast_rows)


def request_cost_profile(
    v: DataFrame, requests: DataFrame, broadcast_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Per logged request: tickets matched, map locations, and valid requests with the same filter.

    Requests that many users repeat and that match many tickets are the ones
    worth computing in advance. Each distinct filter is evaluated once, however
    often it was logged; the order of a list and repeats in it make no
    difference. An invalid request has null counts.
    """
    chosen = ["date_filter", "start_day", "end_day", "violation_codes", "boroughs"]
    parsed = parse_requests(requests, keep=("violation_codes", "boroughs"))
    for name in ("violation_codes", "boroughs"):
        parsed = parsed.withColumn(name, F.array_sort(F.array_distinct(name)))
    # As text, two filters without dates are equal, which nulls in a join are not.
    parsed = parsed.withColumn("_filter", F.when(F.col("valid"), F.to_json(F.struct(*chosen))))
    filters = parsed.where("valid").groupBy("_filter", *chosen).agg(
        F.min("request_id").alias("request_id"), F.count(F.lit(1)).alias("same_filter_requests")
    )
    costs = _filter_location_counts(v, filters, broadcast_rows).groupBy("request_id").agg(
        F.sum("violation_count").alias("_tickets"), F.count(F.lit(1)).alias("_groups")
    )
    profile = filters.join(costs, "request_id", "left").select(
        "_filter",
        F.coalesce("_tickets", F.lit(0)).cast("long").alias("matched_tickets"),
        F.coalesce("_groups", F.lit(0)).cast("long").alias("location_groups"),
        "same_filter_requests",
    )
    return parsed.select("request_id", "_filter").join(profile, "_filter", "left").drop("_filter")


def request_captions(requests: DataFrame, definitions: DataFrame) -> DataFrame:
    """The texts above the map for each logged request: its years, violations and boroughs.

    Lists keep their order and repeats. A code without a definition is called
    unavailable; an unknown borough gives empty text.
    """
    both_dates = given(F.col("start_date")) & given(F.col("end_date"))
    years = F.concat(
        F.substring_index("start_date", "-", 1), F.lit(" - "), F.substring_index("end_date", "-", 1)
    )
    names = F.create_map(*[F.lit(x) for pair in BOROUGH_NAMES.items() for x in pair])
    borough = F.transform("boroughs", lambda b: F.when(b.isNull(), "").otherwise(F.coalesce(F.try_element_at(names, b), F.lit(""))))
    chosen = requests.select("request_id", F.posexplode("violation_codes").alias("_position", "violation_code"))
    labelled = label_codes(chosen, definitions, F.lit(OPTION_LABEL_FALLBACK))
    described = labelled.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("_position", "label"))).alias("_labels")
    )
    return requests.join(described, "request_id", "left").select(
        "request_id",
        F.when(both_dates, years).otherwise(F.lit(ALL_YEARS_CAPTION)).alias("years"),
        F.coalesce(F.array_join("_labels.label", ", "), F.lit(NOTHING_CHOSEN_CAPTION)).alias("code_descriptions"),
        F.when(F.size("boroughs") > F.lit(0), F.array_join(borough, ", "))
        .otherwise(F.lit(NOTHING_CHOSEN_CAPTION))
        .alias("borough_names"),
    )


def dashboard_batch(v: DataFrame, requests: DataFrame) -> DataFrame:
    """Per logged request: its total and its number of map locations; null when invalid."""
    per_request = request_location_counts(v, requests).groupBy("request_id").agg(
        F.sum("violation_count").cast("long").alias("_total"), F.count(F.lit(1)).alias("_groups")
    )
    status = parse_requests(requests).select("request_id", "valid")
    joined = status.join(per_request, "request_id", "left")
    return joined.select(
        "request_id",
        F.when(F.col("valid"), F.coalesce(F.col("_total"), F.lit(0))).cast("long").alias("total_records"),
        F.when(F.col("valid"), F.coalesce(F.col("_groups"), F.lit(0))).cast("long").alias("location_groups"),
    )


# Reference SQL of the request batches, run by the tests in DuckDB. It pairs
# each request with each ticket, which is fine for a small reference run.
_REQUEST_GROUPS = (
    f"rg AS (SELECT pr.request_id, {', '.join('t.' + k for k in LOCATION_KEYS)}, CAST(count(*) AS BIGINT)"
    " AS violation_count FROM pr JOIN parking_tickets t ON pr.valid"
    f" AND t.latitude IS NOT NULL AND t.longitude IS NOT NULL"
    " AND (len(pr.violation_codes) = 0 OR coalesce(list_contains(pr.violation_codes, t.violation_code), false))"
    " AND (len(pr.boroughs) = 0 OR coalesce(list_contains(pr.boroughs, t.boro), false))"
    " AND (NOT pr.date_filter OR t.issue_date BETWEEN pr.sd AND pr.ed)"
    f" GROUP BY pr.request_id, {', '.join('t.' + k for k in LOCATION_KEYS)})"
)
REQUEST_LOCATION_COUNTS_SQL = f"WITH {PARSED_REQUESTS_CTE}, {_REQUEST_GROUPS} SELECT * FROM rg"
DASHBOARD_BATCH_SQL = (
    f"WITH {PARSED_REQUESTS_CTE}, {_REQUEST_GROUPS}, agg AS (SELECT request_id, sum(violation_count) AS t,"
    " count(*) AS g FROM rg GROUP BY request_id) SELECT pr.request_id,"
    " CAST(CASE WHEN pr.valid THEN coalesce(agg.t, 0) END AS BIGINT) AS total_records,"
    " CAST(CASE WHEN pr.valid THEN coalesce(agg.g, 0) END AS BIGINT) AS location_groups"
    " FROM pr LEFT JOIN agg USING (request_id)"
)
