"""Report tables: the daily report, the weekly lines and the publication plan.

Messages are rows, composed for every report date at once from the figure
tables with column expressions; delivery is outside the library.  The texts
are this library's own Spanish wording and always carry the figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.functions import calendar as cal
from gondola.operators import movers as mv
from gondola.operators.basket import product_change
from gondola.plans import periods as pf
from gondola.schemas import UNPRICED_STATUSES
from gondola.session import checkpoint_root, written

FEED_K = 4
CHAT_K = 6
CHANNELS = ("feed", "chat")


def calendar_dates(spark, first_date, last_date) -> DataFrame:
    """Every calendar date from first_date to last_date inclusive."""
    seq = F.sequence(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))
    return spark.range(1).select(F.explode(seq).alias("report_date"))


def month_to_date_figures(history: DataFrame, k: int, dates: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The month-to-date change of every date with readings, and the summary that its k biggest movers are in; both are stored.

    The reading ``dates`` can be given, where the caller has them already.
    """
    checkpoint_root(history.sparkSession)
    summary = written(pf.month_to_date_summary(history, k), "month-to-date")
    return pf.summary_change(summary, pf.reading_dates(history) if dates is None else dates).checkpoint(), summary


def month_to_date_movers(history: DataFrame, ks: tuple[int, ...] = (FEED_K, CHAT_K),
                         figures: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Month-to-date risers and fallers for every ok report date, for each k in ``ks``.

    ``figures`` are the ``month_to_date_figures`` of the history for max(ks) movers, where the caller has them already.
    """
    kmax = max(ks)
    changes, summary = month_to_date_figures(history, kmax) if figures is None else figures
    ok = F.broadcast(changes.where(F.col("status") == "ok"))  # one row for each calendar date at most
    matched = pf.summary_products(summary).join(ok, "report_date", "left_semi")
    widest = mv.top_movers(product_change(matched), ok, ["report_date"], kmax)
    # Every shorter list is a part of the widest; fallers are the tail of the order, so their positions move.
    taken = F.least(F.col("k"), F.col("matched_products"))
    moved = F.col("pos") - (F.least(F.lit(kmax), F.col("matched_products")) - taken)
    out = widest.withColumn("k", F.explode(F.array(*map(F.lit, ks)))).withColumn("taken", taken).withColumn(
        "pos", F.when(F.col("side") == "risers", F.col("pos")).otherwise(moved).cast("int"))
    return out.where(F.col("pos").between(1, F.col("taken"))).select("report_date", "k", "side", "pos", "product", "change_pct")


def _two(x: Column) -> Column:
    return F.format_string("%.2f", x)


def _mover_texts(history: DataFrame, ks: tuple[int, ...], changes: DataFrame, summary: DataFrame) -> DataFrame:
    """Per ok report date, the rendered nonzero month-to-date movers for each k in ``ks``."""
    moved = changes.where(F.col("report_date") != F.col("start_date"))  # the 1st is compared with itself: no change there
    nonzero = mv.nonzero_movers(month_to_date_movers(history, ks, (moved, summary)))
    texts = mv.side_texts(nonzero, ["report_date", "k"])
    cols = []
    for k in ks:
        for side in mv.SIDES:
            cols.append(F.max(F.when(F.col("k") == k, F.col(f"{side}_count"))).alias(f"{side}_count_{k}"))
            cols.append(F.max(F.when(F.col("k") == k, F.col(f"{side}_text"))).alias(f"{side}_text_{k}"))
    return texts.groupBy("report_date").agg(*cols)


def _stored_dates(history: DataFrame) -> DataFrame:
    """The reading dates, one row each, stored because a report looks them up several times."""
    checkpoint_root(history.sparkSession)
    return pf.reading_dates(history).checkpoint()


def report_rows(history: DataFrame, first_date, last_date, ks: tuple[int, ...] = (FEED_K,), only: DataFrame | None = None,
                have: DataFrame | None = None) -> DataFrame:
    """Daily report facts for every calendar date, or only those given, with mover texts for each k in ``ks``.

    Columns risers_text_<k> and fallers_text_<k> hold each side's text; the
    month-to-date figures and movers are computed once for all k.  All reading
    dates, ``have``, can be given where the caller has them already.
    """
    spark = history.sparkSession
    dates = calendar_dates(spark, first_date, last_date)
    if only is not None:
        dates = dates.join(only, "report_date", "left_semi")
        needed = only.select(F.explode(F.array("report_date", cal.month_start("report_date"))).alias("price_date")).distinct()
        history = history.join(needed, "price_date", "left_semi")
    have = _stored_dates(history) if have is None else have
    start_has = have.select(F.col("price_date").alias("start_date"), F.lit(True).alias("has_start"))
    end_has = have.select(F.col("price_date").alias("report_date"), F.lit(True).alias("has_end"))
    frame = (
        dates.withColumn("start_date", cal.month_start("report_date"))
        .join(start_has, "start_date", "left")
        .join(end_has, "report_date", "left")
    )
    changes, summary = month_to_date_figures(history, max(ks), have)
    if only is not None:
        changes = changes.join(only, "report_date", "left_semi")
    mtd = changes.select(
        "report_date", F.col("status").alias("mtd_status"), "matched_products", "change_pct", "midpoint"
    )
    out = (
        frame.join(mtd, "report_date", "left")
        .join(_mover_texts(history, ks, changes, summary), "report_date", "left")
        .join(unavailable_by_date(history), "report_date", "left")
    )
    no_data = ~(F.coalesce("has_start", F.lit(False)) & F.coalesce("has_end", F.lit(False)))
    variant = (
        F.when(no_data, "no_data")
        .when(F.col("report_date") == cal.month_end("report_date"), "month_close")
        .otherwise("month_to_date")
    )
    ok = F.col("mtd_status") == "ok"
    out = out.withColumn("variant", variant).withColumn("month_name", cal.month_name_es("report_date"))
    headline = (
        F.when(F.col("variant") == "no_data",
               F.format_string("%s: sin datos de precios para el %s.", F.col("month_name"), F.col("report_date").cast("string")))
        .when(~ok, F.format_string("%s %s: no hay productos comparables con el día 1.",
                                   F.col("month_name"), F.col("report_date").cast("string")))
        .when(F.col("variant") == "month_close",
              F.format_string("Cierre de %s: la canasta varió %s%% (promedio $%s, %d productos).",
                              F.col("month_name"), _two(F.col("change_pct")), _two(F.col("midpoint")),
                              F.col("matched_products")))
        .otherwise(F.format_string("En lo que va de %s la canasta varió %s%% (promedio $%s, %d productos).",
                                   F.col("month_name"), _two(F.col("change_pct")), _two(F.col("midpoint")),
                                   F.col("matched_products")))
    )
    texts = []
    for k in ks:
        for side in mv.SIDES:
            has = F.coalesce(F.col(f"{side}_count_{k}"), F.lit(0)) > 0
            text = (
                F.when(F.col("variant") == "no_data", F.lit(None).cast("string"))
                .when(has & ok, F.col(f"{side}_text_{k}"))
                .otherwise(F.lit(mv.EMPTY_SIDE_TEXT[side]))
            )
            texts.append(text.alias(f"{side}_text_{k}"))
    return out.select(
        "report_date",
        "variant",
        "month_name",
        F.when(ok, F.col("matched_products")).alias("matched_products"),
        F.when(ok, F.col("change_pct")).alias("change_pct"),
        F.when(ok, F.col("midpoint")).alias("midpoint"),
        F.when(F.col("variant") != "no_data", F.coalesce("unavailable_list", F.lit(""))).alias("unavailable_list"),
        headline.alias("headline"),
        *texts,
    )


def daily_report(history: DataFrame, first_date, last_date, k: int = FEED_K) -> DataFrame:
    """One row per calendar date: variant, month-to-date figures, movers and unavailable products."""
    rows = report_rows(history, first_date, last_date, (k,))
    return rows.withColumnRenamed(f"risers_text_{k}", "risers_text").withColumnRenamed(
        f"fallers_text_{k}", "fallers_text"
    )


def unavailable_by_date(history: DataFrame) -> DataFrame:
    """Per date with zero-coded keys, their sorted list."""
    return history.where(F.col("status") == "zero").groupBy(F.col("price_date").alias("report_date")).agg(
        F.array_join(F.sort_array(F.collect_list("product")), ", ").alias("unavailable_list")
    )


def weekly_report(history: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """On each Monday: last week against the week before, and the change within last week.

    With all reading ``dates`` given, history needs to hold only Mondays and Sundays.
    """
    wow = pf.week_over_week(history, dates)
    vs_prior = F.when(
        F.col("pct").isNotNull(),
        F.format_string("Semana %d: la canasta %s %s%% respecto de la semana anterior.", F.col("week_label"),
                        F.when(F.col("direction") == "down", "bajó").otherwise("subió"), _two(F.abs(F.col("pct")))),
    )
    within = F.when(
        F.col("week_change_pct").isNotNull(),
        F.format_string("Semana %d: de lunes a domingo la canasta varió %s%%.", F.col("week_label"),
                        _two(F.col("week_change_pct"))),
    )
    return wow.select(
        "report_date", "week_label", "pct", "direction", "week_change_pct",
        vs_prior.alias("line_vs_prior"), within.alias("line_within"),
    )


def _msg(kind: str, text: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), text.cast("string").alias("text"))


def unserved_dates(queued: DataFrame, first_date, last_date) -> DataFrame:
    """The calendar dates on which a channel has nothing queued yet; queued has one row for each channel and report_date."""
    served = queued.where(F.col("channel").isin(*CHANNELS)).groupBy("report_date").count().where(F.col("count") == len(CHANNELS))
    return calendar_dates(queued.sparkSession, first_date, last_date).join(served, "report_date", "left_anti")


def run_report(history: DataFrame, new: list, k: int = FEED_K) -> DataFrame:
    """The report of each date in ``new``: month-to-date change, biggest movers and unpriced products, as lists in order.

    ``history`` needs to hold these dates and the first days of their months.
    """
    changes, summary = month_to_date_figures(history, k)
    changes = changes.where(F.col("report_date").isin(new))
    movers = month_to_date_movers(history, (k,), (changes, summary))
    lists = movers.groupBy("report_date").agg(*[
        F.sort_array(F.collect_list(F.when(F.col("side") == side, F.struct("pos", "product"))))["product"].alias(side) for side in mv.SIDES])
    unpriced = history.where(F.col("status").isin(UNPRICED_STATUSES)).groupBy(F.col("price_date").alias("report_date")).agg(
        F.sort_array(F.collect_list("product")).alias("unavailable"))
    none = F.array().cast("array<string>")
    return changes.join(lists, "report_date", "left").join(unpriced, "report_date", "left").select(
        "report_date", "start_date", "status", "matched_products", "change_pct", "midpoint",
        *[F.coalesce(c, none).alias(c) for c in (*mv.SIDES, "unavailable")])


def publication_plan(history: DataFrame, first_date, last_date, only: DataFrame | None = None) -> DataFrame:
    """The ordered messages due on every date, or only those given, for the feed and chat channels."""
    dates, ends = _stored_dates(history), history
    feed = report_rows(history, first_date, last_date, (FEED_K, CHAT_K), only, dates)
    if only is not None:  # the first and last days of both weeks before a Monday
        needed = only.select(F.explode(F.array(*[F.date_sub("report_date", n) for n in (14, 8, 7, 1)])).alias("price_date")).distinct()
        ends = history.join(needed, "price_date", "left_semi")
    weekly = weekly_report(ends, dates).select("report_date", "line_vs_prior", "line_within")
    rows = feed.join(weekly, "report_date", "left")
    d = F.col("report_date")
    no_data_text = F.format_string("Hoy %s no hay datos de precios para informar.", d.cast("string"))
    new_month = F.format_string("Comienza %s: desde hoy seguimos la canasta del mes.", F.col("month_name"))
    weekly_msgs = [_msg("week_over_week", F.col("line_vs_prior")), _msg("week_change", F.col("line_within"))]
    daily_msgs = [_msg("headline", F.col("headline")), _msg("risers", F.col(f"risers_text_{FEED_K}")),
                  _msg("fallers", F.col(f"fallers_text_{FEED_K}"))]
    monday = cal.is_monday(d)
    feed_msgs = (
        F.when(F.col("variant") == "no_data", F.array(_msg("no_data", no_data_text)))
        .when((F.dayofmonth(d) == 1) & monday, F.array(_msg("new_month", new_month), *weekly_msgs))
        .when(F.dayofmonth(d) == 1, F.array(_msg("new_month", new_month)))
        .when(monday, F.array(*weekly_msgs, *daily_msgs))
        .otherwise(F.array(*daily_msgs))
    )
    greeting = _msg("greeting", F.format_string("¡Buen día! Precios de la canasta del %s.", d.cast("string")))
    chat_msgs = F.when(F.col("variant") == "no_data", F.array(greeting, _msg("no_data", no_data_text))).otherwise(
        F.array(greeting, _msg("headline", F.col("headline")), _msg("risers", F.col(f"risers_text_{CHAT_K}")),
                _msg("fallers", F.col(f"fallers_text_{CHAT_K}")))
    )

    def kept(arr: Column) -> Column:
        return F.filter(arr, lambda m: m["text"].isNotNull())

    both = rows.select(
        "report_date",
        F.array(
            F.struct(F.lit("feed").alias("channel"), kept(feed_msgs).alias("msgs")),
            F.struct(F.lit("chat").alias("channel"), kept(chat_msgs).alias("msgs")),
        ).alias("channels"),
    )
    per_channel = both.select("report_date", F.explode("channels").alias("c")).select(
        "report_date", "c.channel", "c.msgs"
    )
    return per_channel.select("channel", "report_date", F.posexplode("msgs").alias("i", "m")).select(
        "channel", "report_date", (F.col("i") + 1).cast("int").alias("seq"), "m.kind", "m.text"
    )


def unqueued_messages(plan: DataFrame, sent: DataFrame) -> DataFrame:
    """Planned messages of the (channel, report_date) pairs not already queued."""
    return plan.join(sent.select("channel", "report_date"), ["channel", "report_date"], "left_anti")

