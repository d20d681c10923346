"""What is likely to come: revenue per territory and day, and customers who will order again.

Both models learn from the order history by plain aggregates, and each has a function that hides the last known
period, predicts it, and reports its error beside that of a simple guess.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantera.plans.orders import current_orders, orders_with_revenue

# Days that a revenue forecast covers.
HORIZON = 28
# Revenue of the last 52 weeks counts, each week less than the one after it.
WEEKS = 52
# What is tried on earlier periods: weeks until a week's weight halves, and how far a forecast follows the mean of its
# own weekday rather than that of all days.
HALF_LIVES = (2, 4, 8, 16, 52)
WEEKDAY_SHARES = (0.0, 0.25, 0.5, 1.0)
# Earlier periods that the settings are tried on.
TRIALS = 4


def daily_revenue(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Revenue per TerritoryID (NULL is one of them) and day with an order."""
    orders = orders_with_revenue(headers, details, ["TerritoryID", "OrderDate"])
    return orders.groupBy("TerritoryID", F.to_date("OrderDate").alias("day")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))


def _expected(daily: DataFrame, ends: list[datetime.date], half_lives, shares) -> DataFrame:
    """Expected revenue of each territory for the days after each of ``ends``, under each pair of settings."""
    end = F.explode(F.array(*[F.lit(e) for e in ends]))
    # A day without revenue keeps territories that sold nothing in the weeks before an end.
    nothing = daily.select("TerritoryID").distinct().select("TerritoryID", end.alias("day"), F.lit(0.0).alias("revenue"))
    seen = daily.union(nothing).select("*", end.alias("end")).withColumn("week", F.floor(F.datediff("end", "day") / 7))
    seen = seen.where((F.col("day") <= F.col("end")) & (F.col("week") < WEEKS)).select(
        "TerritoryID", "end", F.dayofweek("day").alias("weekday"), "week", "revenue", F.explode(F.array(*map(F.lit, half_lives))).alias("half_life"))
    halved = lambda weeks: F.pow(F.lit(2.0), -weeks / F.col("half_life"))
    weights = (1 - halved(F.lit(WEEKS))) / (1 - halved(F.lit(1)))
    own = seen.groupBy("TerritoryID", "end", "half_life", "weekday").agg(F.sum(F.col("revenue") * halved(F.col("week"))).alias("weighted"))
    level = own.withColumn("mean", F.col("weighted") / weights).groupBy("TerritoryID", "end", "half_life").agg(
        (F.sum("mean") / 7).alias("level"), F.map_from_entries(F.collect_list(F.struct("weekday", "mean"))).alias("own"))
    ahead = level.select("*", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("ahead")).select(
        "*", F.expr("date_add(end, ahead)").alias("day"), F.explode(F.array(*map(F.lit, shares))).alias("share"))
    own_mean = F.coalesce(F.try_element_at("own", F.dayofweek("day")), F.lit(0.0))
    forecast = F.greatest(F.lit(0.0), F.col("level") + F.col("share") * (own_mean - F.col("level")))
    return ahead.select("TerritoryID", "day", "half_life", "share", F.round(forecast, 2).alias("forecast"))


def sales_forecast(daily: DataFrame, end: datetime.date | None = None) -> DataFrame:
    """Expected revenue of every territory for the 28 days after ``end`` (by default the last day with an order).

    A forecast is a weighted mean over the last 52 weeks, days without orders counting as 0. How fast weights fall
    and how much the weekday matters is what had the smallest squared error on the four periods before ``end``. One
    setting serves all territories, so that their sum stays near what they had together. ``daily`` is the result of
    :func:`daily_revenue`; it has one row per territory and day, however many orders there are."""
    end = end or daily.agg(F.max("day")).first()[0]
    if end is None:
        return daily.select("TerritoryID", "day", F.col("revenue").alias("forecast"))
    known = daily.where(F.col("day") <= F.lit(end))
    before = [end - datetime.timedelta(days=HORIZON * i) for i in range(1, TRIALS + 1)]
    tried, actual = _expected(known, before, HALF_LIVES, WEEKDAY_SHARES).alias("t"), known.alias("a")
    same = F.col("t.TerritoryID").eqNullSafe(F.col("a.TerritoryID")) & (F.col("t.day") == F.col("a.day"))
    error = F.avg(F.pow(F.col("forecast") - F.coalesce("revenue", F.lit(0.0)), F.lit(2)))
    best = tried.join(actual, same, "left").groupBy("half_life", "share").agg(F.round(error, 2).alias("error")).orderBy(
        "error", F.desc("half_life"), "share").first()
    return _expected(known, [end], [best["half_life"]], [best["share"]]).select("TerritoryID", "day", "forecast")


def forecast_errors(daily: DataFrame) -> DataFrame:
    """Mean absolute error per territory and day over the last 28 known days: that of forecasting them from the days
    before, and that of repeating the 28 days before. No rows if there are no orders."""
    end = daily.agg(F.max("day")).first()[0]
    cut = end and end - datetime.timedelta(days=HORIZON)
    cells = daily.select("TerritoryID").distinct().count() * HORIZON
    if cut is None or daily.where(F.col("day") <= F.lit(cut)).isEmpty():
        return daily.sparkSession.createDataFrame([], "method string, mean_absolute_error double, predicted double, actual double")
    none = F.lit(0.0)
    forecast = sales_forecast(daily.where(F.col("day") <= F.lit(cut)), cut).select("TerritoryID", "day", "forecast", none, none)
    repeat = daily.select("TerritoryID", F.date_add("day", HORIZON).alias("day"), none, F.col("revenue"), none)
    actual = daily.select("TerritoryID", "day", none, none, F.col("revenue"))
    each = forecast.union(repeat).union(actual).toDF("TerritoryID", "day", "forecast", "repeat", "actual").where(
        F.col("day").between(F.lit(cut) + F.expr("INTERVAL 1 DAY"), F.lit(end))).groupBy("TerritoryID", "day").agg(
        *[F.sum(c).alias(c) for c in ("forecast", "repeat", "actual")])
    methods = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("value")) for m in ("forecast", "repeat")]))
    return each.select("actual", methods.alias("m")).groupBy("m.method").agg(
        (F.sum(F.abs(F.col("m.value") - F.col("actual"))) / cells).alias("mean_absolute_error"),
        F.sum("m.value").alias("predicted"), F.sum("actual").alias("actual"))


# Days for which a customer's next order is predicted.
NEXT_DAYS = 90
# Customers of the overall share that each group is mixed with, so that small groups stay near it.
PRIOR = 50


def order_days(headers: DataFrame) -> DataFrame:
    """The days on which each customer ordered."""
    return current_orders(headers).select("CustomerID", F.to_date("OrderDate").alias("day")).distinct()


def purchase_chance(days: DataFrame, end: datetime.date | None = None) -> DataFrame:
    """Each customer's chance of an order in the 90 days after ``end`` (by default the last day with an order).

    Customers are grouped by how long ago they last ordered and on how many days they did, both on a scale of powers
    of two. A group's chance is the share of those who were in it 90 days ago and have ordered since, mixed
    with the share of all customers. There are a few dozen groups, whatever the number of customers."""
    end = end or days.agg(F.max("day")).first()[0]
    cut = F.date_sub(F.lit(end).cast("date"), NEXT_DAYS)

    def group(last, count):
        return F.struct(F.floor(F.log2(F.datediff(last[1], last[0]) / 15 + 1)).alias("since"), F.floor(F.log2(count)).alias("often"))

    early = F.when(F.col("day") <= cut, F.col("day"))
    each = days.where(F.col("day") <= F.lit(end).cast("date")).groupBy("CustomerID").agg(
        F.max("day").alias("last"), F.count("day").alias("n"), F.max(early).alias("early_last"), F.count(early).alias("early_n"))
    each = each.select("CustomerID", group((F.col("last"), F.lit(end).cast("date")), F.col("n")).alias("now"),
                       F.when(F.col("early_n") > 0, group((F.col("early_last"), cut), F.col("early_n"))).alias("then"),
                       (F.col("last") > cut).cast("int").alias("again"))
    learned = each.where(F.col("then").isNotNull()).groupBy("then").agg(F.count(F.lit(1)).alias("n"), F.sum("again").alias("again"))
    whole = learned.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("again"), F.lit(0))).first()
    overall = (whole[1] + 1) / (whole[0] + 2)
    shares = learned.select(F.col("then").alias("now"), ((F.col("again") + PRIOR * overall) / (F.col("n") + PRIOR)).alias("chance"))
    return each.join(F.broadcast(shares), "now", "left").select("CustomerID", F.coalesce("chance", F.lit(overall)).alias("chance"))


def chance_errors(days: DataFrame) -> DataFrame:
    """Mean squared error over the last 90 known days: of the chances that the days before them give, and of one equal
    chance for all, the share of customers who ordered in the 90 days before. No customers, no error (NULL)."""
    end = days.agg(F.max("day")).first()[0]
    cut = end and end - datetime.timedelta(days=NEXT_DAYS)
    before = cut and cut - datetime.timedelta(days=NEXT_DAYS)
    known = days.where(F.col("day") <= F.lit(cut).cast("date"))
    equal = known.groupBy("CustomerID").agg(F.max("day").alias("last")).agg(
        F.avg((F.col("last") > F.lit(before).cast("date")).cast("double"))).first()[0]
    later = days.where(F.col("day") > F.lit(cut).cast("date")).select("CustomerID", F.lit(1.0).alias("outcome")).distinct()
    each = purchase_chance(known, cut).join(later, "CustomerID", "left").na.fill(0.0, ["outcome"])
    methods = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), value.alias("chance")) for m, value in (
        ("chance", F.col("chance")), ("equal", F.lit(equal).cast("double")))]))
    return each.select("outcome", methods.alias("m")).groupBy("m.method").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.pow(F.col("m.chance") - F.col("outcome"), F.lit(2))).alias("mean_squared_error"))
