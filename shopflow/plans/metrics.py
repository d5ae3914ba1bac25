"""Engagement, funnel and activity metrics over the gold tables.

Inputs are the frames built in ``shopflow.plans.gold``:

* ``events``: event facts (``fact_events`` columns, with ``event_timestamp_micros``
  where noted);
* ``rows``: item facts joined to their event (``engagement_rows``), which also
  carry ``event_name`` and ``platform``;
* ``view``: the engagement view (``rows`` with a list name).

Event names are compared exactly, so mis-cased or padded names form their own
groups and never count as funnel steps. Every aggregate is a ``groupBy`` with
map-side partial aggregation; windows only run over already aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import seconds_between
from shopflow.operators.ranking import dense_rank
from shopflow.operators.runs import time_chunk, with_next

VIEW_LIST, VIEW_ITEM, CHECKOUT, PURCHASE = "view_item_list", "view_item", "begin_checkout", "purchase"


def _is(name: str) -> Column:
    return F.col("event_name") == F.lit(name)


def _ratio(num: str | Column, den: str | Column) -> Column:
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def _sessions_at(name: str) -> Column:
    return F.count_distinct(F.when(_is(name), F.col("session_id")))


def _line_value() -> Column:
    """What a purchased item row cost: its total price, else price times quantity."""
    return F.coalesce(F.col("total_price"), F.col("price") * F.col("quantity"))


# ---- lists --------------------------------------------------------------------


def list_frequency(view: DataFrame) -> DataFrame:
    """Rows of the engagement view per exact list name, most consulted first."""
    return (
        view.groupBy("item_list_name")
        .agg(F.count(F.lit(1)).alias("total_consultas"))
        .orderBy(F.desc("total_consultas"), F.asc("item_list_name"))
    )


def list_impressions(view: DataFrame) -> DataFrame:
    shown = view.where(_is(VIEW_LIST))
    return shown.groupBy("item_list_name").agg(
        F.count_distinct("event_id").alias("list_views"),
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("item_id").alias("distinct_products"),
        F.count_distinct("user_id").alias("users"),
    )


def _impressions_clicks(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_if(_is(VIEW_LIST)).alias("impressions"),
        F.count_if(_is(VIEW_ITEM)).alias("clicks"),
    ).withColumn("ctr", _ratio("clicks", F.when(F.col("impressions") > 0, F.col("impressions"))))


def list_ctr(view: DataFrame) -> DataFrame:
    """Clicks over impressions per list, with a dense rank (null CTR ranks last)."""
    per_list = _impressions_clicks(view, ["item_list_name"])
    ranked = dense_rank(per_list, "ctr", F.desc_nulls_last("ctr"), "ctr_rank")
    return ranked.withColumn("ctr_rank", F.col("ctr_rank").cast("int"))


def list_position_ctr(view: DataFrame) -> DataFrame:
    return _impressions_clicks(view, ["item_list_name", "position_in_list"])


def list_name_variants(view: DataFrame) -> DataFrame:
    """Raw list names whose canonical form (trimmed, inner white space collapsed, lower case) is shared."""
    stripped = F.regexp_replace(F.col("item_list_name"), r"^(?U)\s+|(?U)\s+$", "")
    canonical = F.lower(F.regexp_replace(stripped, r"(?U)\s+", " "))
    per_name = view.groupBy("item_list_name").agg(F.count(F.lit(1)).alias("view_rows"))
    per_name = per_name.withColumn("canonical_name", canonical)
    variants = F.count(F.lit(1)).over(Window.partitionBy("canonical_name"))
    return (
        per_name.withColumn("variants", variants)
        .where(F.col("variants") >= 2)
        .select("canonical_name", "item_list_name", "view_rows", "variants")
    )


def top_products_per_list(view: DataFrame, k: int = 10) -> DataFrame:
    clicks = (
        view.where(_is(VIEW_ITEM) & F.col("item_id").isNotNull())
        .groupBy("item_list_name", "item_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    rank = F.row_number().over(Window.partitionBy("item_list_name").orderBy(F.desc("clicks"), F.asc("item_id")))
    return (
        clicks.withColumn("click_rank", rank.cast("int"))
        .where(F.col("click_rank") <= k)
        .select("item_list_name", "click_rank", "item_id", "clicks")
    )


# ---- products -----------------------------------------------------------------


def product_impressions(rows: DataFrame) -> DataFrame:
    shown = rows.where(_is(VIEW_LIST))
    return shown.groupBy("item_id", "item_list_name").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.avg("position_in_list").cast("double").alias("avg_position"),
    )


def product_funnel(rows: DataFrame) -> DataFrame:
    agg = rows.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        _sessions_at(VIEW_LIST).alias("list_sessions"),
        _sessions_at(VIEW_ITEM).alias("view_sessions"),
        _sessions_at(CHECKOUT).alias("checkout_sessions"),
        _sessions_at(PURCHASE).alias("purchase_sessions"),
        F.coalesce(F.sum(F.when(_is(PURCHASE), F.col("quantity"))), F.lit(0)).cast("bigint").alias("purchased_units"),
    )
    conv = _ratio("purchase_sessions", F.when(F.col("view_sessions") > 0, F.col("view_sessions")))
    return agg.select(
        "item_id", "list_sessions", "view_sessions", "checkout_sessions", "purchase_sessions",
        conv.alias("conversion_rate"), "purchased_units",
    )


def brand_category_funnel(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("item_brand", "item_category").agg(
        _sessions_at(VIEW_ITEM).alias("view_sessions"),
        _sessions_at(CHECKOUT).alias("checkout_sessions"),
        _sessions_at(PURCHASE).alias("purchase_sessions"),
    )
    return agg.withColumn(
        "conversion_rate", _ratio("purchase_sessions", F.when(F.col("view_sessions") > 0, F.col("view_sessions")))
    )


def revenue_by_product(rows: DataFrame) -> DataFrame:
    """Orders, units and revenue (total price, else price times quantity) per purchased product."""
    bought = rows.where(_is(PURCHASE) & F.col("item_id").isNotNull())
    agg = bought.groupBy("item_id").agg(
        F.count_distinct("event_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(_line_value()).cast("decimal(22,4)").alias("revenue"),
    )
    return agg.orderBy(F.desc_nulls_last("revenue"), F.asc("item_id"))


def list_purchase_attribution(rows: DataFrame) -> DataFrame:
    """Purchased items credited to the list on which the session last showed or opened the product before.

    A list name on the purchase itself does not count. Purchases without an
    earlier list have a row of their own, with a null name.
    """
    micros = F.unix_micros("event_timestamp")
    seen = F.col("item_list_name").isNotNull() & F.col("event_name").isin(VIEW_LIST, VIEW_ITEM)
    staged = rows.where(F.col("item_id").isNotNull() & (_is(PURCHASE) | seen)).withColumn("_micros", micros)
    source = F.when(seen, F.struct("_micros", "event_item_id", "item_list_name"))
    earlier = Window.partitionBy("session_id", "item_id").orderBy("_micros").rangeBetween(Window.unboundedPreceding, -1)
    bought = staged.withColumn("_source", F.max(source).over(earlier)).where(_is(PURCHASE))
    return bought.groupBy(F.col("_source.item_list_name").alias("item_list_name")).agg(
        F.count(F.lit(1)).alias("purchased_items"),
        F.count_distinct("session_id").alias("purchase_sessions"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(_line_value()).cast("decimal(22,4)").alias("revenue"),
    )


def discount_conversion(rows: DataFrame) -> DataFrame:
    """Detail-view-to-purchase conversion of (session, product) pairs, split by discount flag."""
    pairs = rows.where(F.col("item_id").isNotNull()).groupBy("session_id", "item_id").agg(
        F.max(_is(VIEW_ITEM)).alias("viewed"),
        F.max(_is(PURCHASE)).alias("purchased"),
        F.coalesce(F.max(F.when(_is(VIEW_ITEM), F.col("has_discount"))), F.lit(False)).alias("has_discount"),
    )
    agg = pairs.where("viewed").groupBy("has_discount").agg(
        F.count(F.lit(1)).alias("viewed_pairs"),
        F.count_if("purchased").alias("purchased_pairs"),
    )
    return agg.withColumn("conversion_rate", _ratio("purchased_pairs", "viewed_pairs"))


def installment_usage(purchase_items: DataFrame) -> DataFrame:
    """Item rows and value per number of installments, over items of purchase events."""
    return purchase_items.where(_is(PURCHASE)).groupBy("number_of_installments").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("total_price").cast("decimal(22,4)").alias("total_value"),
    )


def heavy_hitter_products(rows: DataFrame, k: int = 50) -> DataFrame:
    """The k most viewed products.

    Counts are exact: a ``groupBy`` combines per partition before the shuffle,
    so memory per task is bounded by the products in that partition, and only
    the top k rows reach the driver. Exact counts meet any error bound.
    """
    views = rows.where(_is(VIEW_ITEM) & F.col("item_id").isNotNull())
    counts = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("approx_views"))
    return counts.orderBy(F.desc("approx_views"), F.asc("item_id")).limit(k)


def latest_item_attributes(items: DataFrame) -> DataFrame:
    """``items``: silver item rows with ``event_timestamp_micros``."""
    order = F.struct("event_timestamp_micros", "message_id", "item_index")
    attrs = F.struct("item_name", "item_brand", "item_category", "item_category2", "price", "event_timestamp_micros")
    agg = items.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.max_by(attrs, order).alias("_l"), F.count(F.lit(1)).alias("appearances")
    )
    return agg.select(
        "item_id",
        *[F.col(f"_l.{c}").alias(c) for c in ("item_name", "item_brand", "item_category", "item_category2", "price")],
        F.timestamp_micros("_l.event_timestamp_micros").alias("seen_at"),
        "appearances",
    )


# ---- sessions -----------------------------------------------------------------


def session_summary(events: DataFrame) -> DataFrame:
    first = F.struct("event_timestamp", "event_id")
    agg = events.groupBy("session_id").agg(
        F.min_by("user_id", first).alias("user_id"),
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is(VIEW_LIST)).alias("list_views"),
        F.count_if(_is(VIEW_ITEM)).alias("item_views"),
        F.max(_is(CHECKOUT)).alias("has_checkout"),
        F.max(_is(PURCHASE)).alias("has_purchase"),
        F.min_by("platform", first).alias("first_platform"),
    )
    return agg.select(
        "session_id", "user_id", "session_start", "session_end",
        seconds_between(F.col("session_end"), F.col("session_start")).alias("duration_seconds"),
        "events", "list_views", "item_views", "has_checkout", "has_purchase", "first_platform",
    )


def _session_firsts(events: DataFrame) -> DataFrame:
    first = F.struct("event_timestamp", "event_id")
    return events.groupBy("session_id").agg(
        F.min_by(F.struct("event_date", "platform", "event_id"), first).alias("_f"),
        F.count(F.lit(1)).alias("events"),
        F.max(_is(CHECKOUT)).alias("has_checkout"),
        F.max(_is(PURCHASE)).alias("has_purchase"),
    )


def bounce_rate(events: DataFrame) -> DataFrame:
    s = _session_firsts(events)
    agg = s.groupBy(F.col("_f.event_date").alias("session_date"), F.col("_f.platform").alias("platform")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("events") == 1).alias("bounced"),
    )
    return agg.withColumn("bounce_rate", _ratio("bounced", "sessions"))


def cart_abandonment(events: DataFrame) -> DataFrame:
    s = _session_firsts(events).where("has_checkout")
    agg = s.groupBy(F.col("_f.event_date").alias("session_date")).agg(
        F.count(F.lit(1)).alias("checkout_sessions"),
        F.count_if(~F.col("has_purchase")).alias("abandoned"),
    )
    return agg.withColumn("abandonment_rate", _ratio("abandoned", "checkout_sessions"))


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Purchasing sessions: time from first event to first purchase, and events before it.

    The per-session summary is joined back to the events on ``session_id``;
    adaptive execution splits a skewed session partition of that join.
    """
    per = events.groupBy("session_id").agg(
        F.min_by("user_id", F.struct("event_timestamp", "event_id")).alias("user_id"),
        F.min("event_timestamp").alias("session_start"),
        F.min(F.when(_is(PURCHASE), F.col("event_timestamp"))).alias("first_purchase_at"),
    ).where(F.col("first_purchase_at").isNotNull())
    before = (
        events.select("session_id", "event_timestamp")
        .join(per.select("session_id", "first_purchase_at"), "session_id")
        .groupBy("session_id")
        .agg(F.count_if(F.col("event_timestamp") < F.col("first_purchase_at")).alias("events_before_purchase"))
    )
    return per.join(before, "session_id").select(
        "session_id", "user_id", "session_start", "first_purchase_at",
        seconds_between(F.col("first_purchase_at"), F.col("session_start")).alias("seconds_to_purchase"),
        "events_before_purchase",
    )


def session_entry_lists(events: DataFrame, rows: DataFrame) -> DataFrame:
    """The list on each session's first event (its lowest-position item), and purchase rates."""
    entry_per_event = rows.groupBy("event_id").agg(
        F.min_by("item_list_name", F.struct("position_in_list", "event_item_id")).alias("entry_list")
    )
    s = _session_firsts(events).select(F.col("_f.event_id").alias("event_id"), "has_purchase")
    joined = s.join(entry_per_event, "event_id", "left")
    agg = joined.groupBy("entry_list").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("has_purchase").alias("purchase_sessions")
    )
    return agg.withColumn("purchase_rate", _ratio("purchase_sessions", "sessions"))


def funnel_step_transitions(events: DataFrame) -> DataFrame:
    """Counts of consecutive event-name pairs within sessions, with '(exit)' after the last event."""
    staged = events.select(
        "session_id", F.unix_micros("event_timestamp").alias("event_timestamp_micros"), "raw_message_id", "event_name"
    )
    nxt = with_next(
        staged,
        keys=["session_id"],
        order=["event_timestamp_micros", "raw_message_id"],
        value="event_name",
        chunk=time_chunk("event_timestamp_micros"),
        out_col="to_event",
    )
    pairs = nxt.select(
        F.col("event_name").alias("from_event"), F.coalesce("to_event", F.lit("(exit)")).alias("to_event")
    )
    agg = pairs.groupBy("from_event", "to_event").agg(F.count(F.lit(1)).alias("transitions"))
    leaving = F.sum("transitions").over(Window.partitionBy("from_event"))
    return agg.withColumn("share", _ratio(F.col("transitions"), leaving))


def session_gap_histogram(messages: DataFrame) -> DataFrame:
    """How long users pause between consecutive events, in whole minutes rounded up, per platform of the later event."""
    staged = messages.select("user_id", "message_id", "event_timestamp_micros", F.struct("event_timestamp_micros", "platform").alias("event"))
    following = with_next(
        staged,
        keys=["user_id"],
        order=["event_timestamp_micros", "message_id"],
        value="event",
        chunk=time_chunk("event_timestamp_micros"),
        out_col="later",
    ).where("later IS NOT NULL")
    minutes = F.expr("(later.event_timestamp_micros - event_timestamp_micros + 59999999) div 60000000")
    counted = following.groupBy("later.platform", minutes.alias("gap_minutes")).agg(F.count(F.lit(1)).alias("gaps"))
    platform = Window.partitionBy("platform")
    up_to = F.sum("gaps").over(platform.orderBy("gap_minutes").rowsBetween(Window.unboundedPreceding, 0))
    return counted.withColumn("share_up_to", up_to / F.sum("gaps").over(platform))


def user_session_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
        _sessions_at(PURCHASE).alias("purchase_sessions"),
    )


def approx_session_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Session-length quantiles (0.5, 0.9, 0.99) per first platform; rank error 1/accuracy."""
    qs = [0.5, 0.9, 0.99]
    agg = sessions.groupBy(F.col("first_platform").alias("platform")).agg(
        F.percentile_approx("duration_seconds", qs, accuracy).alias("_v"),
        F.count(F.lit(1)).alias("sessions"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return agg.select("platform", F.explode(pairs).alias("_p"), "sessions").select(
        "platform", F.col("_p.q").alias("q"), F.col("_p.v").cast("double").alias("duration_seconds"), "sessions"
    )


# ---- users and activity -------------------------------------------------------


def event_summary(events: DataFrame) -> DataFrame:
    agg = events.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    return agg.orderBy(F.desc("event_count"), F.asc("event_name"))


def hourly_event_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "event_hour", "event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    per_day = events.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("events"),
    )
    firsts = events.groupBy("user_id").agg(F.min("event_date").alias("event_date"))
    new = firsts.groupBy("event_date").agg(F.count(F.lit(1)).alias("new_users"))
    return per_day.join(new, "event_date", "left").select(
        "event_date", "active_users", F.coalesce("new_users", F.lit(0)).alias("new_users"), "sessions", "events"
    )


def platform_daily_mix(events: DataFrame) -> DataFrame:
    agg = events.groupBy("event_date", "platform").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
    day_total = F.sum("events").over(Window.partitionBy("event_date"))
    return agg.withColumn("event_share", _ratio(F.col("events"), day_total))


def bot_user_flags(events: DataFrame, max_events_per_minute: int = 30, max_events_per_day: int = 1000) -> DataFrame:
    per_minute = events.groupBy("user_id", F.date_trunc("minute", "event_timestamp").alias("_m")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_day = events.groupBy("user_id", "event_date").agg(F.count(F.lit(1)).alias("n"))
    peak_min = per_minute.groupBy("user_id").agg(
        F.max("n").alias("peak_events_per_minute"), F.sum("n").alias("total_events")
    )
    peak_day = per_day.groupBy("user_id").agg(F.max("n").alias("peak_events_per_day"))
    return (
        peak_min.join(peak_day, "user_id")
        .where((F.col("peak_events_per_minute") > max_events_per_minute) | (F.col("peak_events_per_day") > max_events_per_day))
        .select("user_id", "peak_events_per_minute", "peak_events_per_day", F.col("total_events").cast("bigint"))
    )


def user_cohort_retention(events: DataFrame) -> DataFrame:
    """Weekly (Monday-start) cohorts by first event and the share active in each later week."""
    week = F.date_trunc("week", F.to_date("event_date")).cast("date")
    active = events.select("user_id", week.alias("week")).distinct()
    cohort = active.groupBy("user_id").agg(F.min("week").alias("cohort"))
    joined = active.join(cohort, "user_id")
    offset = (F.datediff("week", "cohort") / 7).cast("int")
    per = joined.groupBy("cohort", offset.alias("week_offset")).agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    return per.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM-dd").alias("cohort_week"),
        "week_offset", "cohort_users", "active_users",
        _ratio("active_users", "cohort_users").alias("retention"),
    )


def first_platform_per_user(messages: DataFrame) -> DataFrame:
    order = F.struct("event_timestamp_micros", "message_id")
    agg = messages.groupBy("user_id").agg(F.min_by(F.struct("platform", "event_timestamp_micros"), order).alias("_f"))
    return agg.select(
        "user_id", F.col("_f.platform").alias("first_platform"),
        F.timestamp_micros("_f.event_timestamp_micros").alias("first_event_at"),
    )


def latest_platform_per_user(messages: DataFrame) -> DataFrame:
    order = F.struct("event_timestamp_micros", "message_id")
    agg = messages.groupBy("user_id").agg(F.max_by(F.struct("platform", "event_timestamp_micros"), order).alias("_l"))
    return agg.select(
        "user_id", F.col("_l.platform").alias("last_platform"),
        F.timestamp_micros("_l.event_timestamp_micros").alias("last_event_at"),
    )


# ---- windows of time ----------------------------------------------------------


def trailing_window_metrics(events: DataFrame, view: DataFrame, as_of: dt.date | str, days: int = 7) -> DataFrame:
    """Per-list impressions, clicks and CTR over the ``days`` ending at ``as_of``, plus a whole-window row.

    The whole-window row (null list name) also carries bounce and conversion
    rates of the sessions cut to the window.
    """
    end = dt.date.fromisoformat(str(as_of))
    start = end - dt.timedelta(days=days - 1)
    lo, hi = start.isoformat(), end.isoformat()
    in_window = (F.col("event_date") >= lo) & (F.col("event_date") <= hi)
    v = view.where(in_window)
    per_list = _impressions_clicks(v, ["item_list_name"]).select(
        "item_list_name", "impressions", "clicks", "ctr",
        F.lit(None).cast("double").alias("bounce_rate"), F.lit(None).cast("double").alias("conversion_rate"),
    )
    # Both whole-window aggregates are keyed by the window end, so they meet in a one-row equi-join.
    key = F.lit(hi).alias("window_end")
    total = v.groupBy(key).agg(
        F.count_if(_is(VIEW_LIST)).alias("impressions"), F.count_if(_is(VIEW_ITEM)).alias("clicks")
    )
    per_session = events.where(in_window).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(_is(PURCHASE)).alias("p"), F.max(_is(VIEW_ITEM)).alias("v")
    )
    sessions = per_session.groupBy(key).agg(
        _ratio(F.count_if(F.col("n") == 1), F.count(F.lit(1))).alias("bounce_rate"),
        _ratio(F.count_if("p"), F.when(F.count_if("v") > 0, F.count_if("v"))).alias("conversion_rate"),
    )
    whole = total.join(sessions, "window_end", "full_outer").select(
        F.lit(None).cast("string").alias("item_list_name"),
        F.coalesce("impressions", F.lit(0)).alias("impressions"),
        F.coalesce("clicks", F.lit(0)).alias("clicks"),
        _ratio("clicks", F.when(F.col("impressions") > 0, F.col("impressions"))).alias("ctr"),
        "bounce_rate", "conversion_rate",
    )
    out = per_list.unionByName(whole)
    return out.select(F.lit(lo).alias("window_start"), F.lit(hi).alias("window_end"), *out.columns)


def daily_platform_list_metrics(rows: DataFrame) -> DataFrame:
    """Impressions, clicks, reach and conversion per day, by platform and list, with subtotals.

    A subtotal has null in place of the platform, the list name or both, and
    counts each session and user once. Rows are first combined per session, so
    only sessions are copied for the subtotals.
    """
    day, parts, who = "event_date", ["platform", "item_list_name"], ["session_id", "user_id"]
    flags = [F.max("viewed").alias("viewed"), F.max("purchased").alias("purchased")]
    per_session = rows.where("item_list_name IS NOT NULL").groupBy(day, *parts, *who).agg(
        F.count_if(_is(VIEW_LIST)).alias("impressions"), F.count_if(_is(VIEW_ITEM)).alias("clicks"),
        F.max(_is(VIEW_ITEM)).alias("viewed"), F.max(_is(PURCHASE)).alias("purchased"))
    sets = [[day, *kept, *who] for kept in (parts, parts[:1], parts[1:], [])]
    totals = per_session.groupingSets(sets, day, *parts, *who).agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), *flags, F.grouping_id().alias("_level"))
    agg = totals.groupBy(day, *parts, "_level").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("viewed"), F.col("session_id"))).alias("view_sessions"),
        F.count_distinct(F.when(F.col("purchased"), F.col("session_id"))).alias("purchase_sessions"),
    )
    return agg.select(
        day, *parts, "impressions", "clicks", _ratio("clicks", "impressions").alias("ctr"), "sessions", "users",
        "view_sessions", "purchase_sessions", _ratio("purchase_sessions", "view_sessions").alias("conversion_rate"))


def latest_event_date(events: DataFrame) -> str | None:
    """The latest event date (one distributed aggregate; a single value reaches the driver)."""
    row = events.agg(F.max("event_date").alias("d")).first()
    return row["d"] if row else None
