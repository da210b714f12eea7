"""Descriptive models over the marts and the warehouse: a revenue trend line,
customer segments from recency, frequency and spend, and a next-month demand
forecast per product.  All fits are closed-form aggregates (sums of products),
so they run as ordinary distributed group-bys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowcart.plans.insights import customer_rfm, fact_by
from snowcart.plans.warehouse import Warehouse


def monthly_revenue_trend_fit(time_sales: DataFrame) -> DataFrame:
    """Ordinary least-squares line of monthly revenue on the month index.

    x counts months from the first month with revenue; slope and r_squared are
    NULL with fewer than two distinct months."""
    points = time_sales.where(F.col("total_revenue").isNotNull())
    ym = F.col("year") * 12 + F.col("month")
    first = points.select(F.min(ym)).scalar()
    xy = points.select((ym - first).cast("double").alias("x"), F.col("total_revenue").alias("y"))
    enough = F.countDistinct("x") >= 2
    return xy.agg(F.count(F.lit(1)).alias("months"),
                  F.when(enough, F.regr_slope("y", "x")).alias("slope"),
                  F.when(enough, F.regr_intercept("y", "x")).otherwise(F.avg("y")).alias("intercept"),
                  F.when(enough, F.regr_r2("y", "x")).alias("r_squared"))


def revenue_seasonality(time_sales: DataFrame) -> DataFrame:
    """Monthly revenue split into its trend and the season.

    The trend is a centred twelve-month mean (both end months count half).  A
    month of the year's index is its mean ratio to the trend, scaled so that
    all indexes average 1.  Months without sales count as 0."""
    month = (F.col("year") * 12 + F.col("month") - 1).alias("m")
    sold = time_sales.select(month, F.coalesce("total_revenue", F.lit(0.0)).cast("decimal(18,2)").alias("sold"))
    every = sold.agg(F.min("m").alias("a"), F.max("m").alias("z")).where(F.col("a").isNotNull())
    months = (every.select(F.explode(F.sequence("a", "z")).alias("m")).join(sold, "m", "left")
              .withColumn("sold", F.coalesce("sold", F.lit(0).cast("decimal(18,2)"))))
    # Each month adds to the trend of the six months before and after it.
    weight = F.when(F.abs("away") == 6, 1).otherwise(2)
    trend = (months.withColumn("away", F.explode(F.sequence(F.lit(-6), F.lit(6))))
             .groupBy((F.col("m") + F.col("away")).alias("m"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("sold") * weight).alias("total"))
             .where(F.col("n") == 13).select("m", (F.col("total").cast("double") / 24).alias("trend")))
    months = months.join(trend, "m", "left").withColumn("of_year", F.col("m") % 12)
    raw = (months.where(F.col("trend") > 0).groupBy("of_year")
           .agg(F.avg(F.col("sold").cast("double") / F.col("trend")).alias("raw")))
    level = raw.select(F.avg("raw")).scalar()
    index = raw.select("of_year", (F.col("raw") / F.nullif(level, F.lit(0.0))).alias("seasonal_index"))
    revenue = F.col("sold").cast("double")
    return months.join(index, "of_year", "left").select(
        F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("of_year") + 1).cast("int").alias("month"),
        revenue.alias("total_revenue"), "trend", "seasonal_index",
        (revenue / F.nullif("seasonal_index", F.lit(0.0))).alias("adjusted_revenue"))


# Segment rules over RFM scores 1..4 (4 = best): (segment, condition on r, f, m).
SEGMENT_RULES = [
    ("champions", lambda r, f, m: (r >= 4) & (f >= 3) & (m >= 3)),
    ("loyal", lambda r, f, m: (f >= 3) & (m >= 3)),
    ("new", lambda r, f, m: (r >= 3) & (f <= 1)),
    ("at_risk", lambda r, f, m: (r <= 2) & (m >= 3)),
    ("hibernating", lambda r, f, m: (r <= 1)),
]


def _score(c: str, cuts: list[float], higher_is_better: bool = True) -> F.Column:
    """Quartile score 1..4 of a column against three cut points."""
    below = sum((F.when(F.col(c) > v, 1).otherwise(0) for v in cuts), F.lit(0))
    score = below + 1
    return score if higher_is_better else (5 - score)


def customer_segments(wh: Warehouse) -> DataFrame:
    """Behaviour segments of buying customers from recency, frequency and spend.

    Each measure is scored 1..4 against its approximate quartiles (computed by
    a distributed sketch, three cut points per measure come back), and simple
    rules turn the scores into a segment; the rest are 'regular'."""
    rfm = customer_rfm(wh)
    quantiles = rfm.approxQuantile(["recency_days", "frequency", "monetary"], [0.25, 0.5, 0.75], 0.001)
    r_cut, f_cut, m_cut = quantiles
    scored = rfm.select("customer_id", "recency_days", "frequency", "monetary",
                        _score("recency_days", r_cut, higher_is_better=False).alias("r_score"),
                        _score("frequency", f_cut).alias("f_score"),
                        _score("monetary", m_cut).alias("m_score"))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = F.lit("regular")
    for name, rule in reversed(SEGMENT_RULES):
        segment = F.when(rule(r, f, m), name).otherwise(segment)
    return scored.withColumn("segment", segment)


def product_monthly_units(wh: Warehouse) -> DataFrame:
    """Units sold per product and calendar month index (year * 12 + month - 1)."""
    pairs = fact_by(wh, "product_id", "date_id")
    return (pairs.join(wh.small("dim_date").select("date_id", "year", "month"), "date_id")
            .groupBy("product_id", (F.col("year") * 12 + F.col("month") - 1).alias("month_index"))
            .agg(F.sum("units").alias("units")))


def product_demand_forecast(wh: Warehouse, history_months: int = 12) -> DataFrame:
    """Next-month units of every product that ever sold, from its last
    ``history_months`` months.

    Months without sales count as zero, also where that is all of them.  The forecast is the least-squares
    trend over the window evaluated one month after the last month of the
    whole fact, floored at zero; ``baseline`` is the window's monthly mean.
    Each product's fit is a handful of sums, so this is one group-by."""
    if history_months < 2:
        raise ValueError("a trend needs a history of at least two months")
    units = product_monthly_units(wh)
    last = units.select(F.max("month_index")).scalar()
    recent = F.col("month_index") > last - history_months
    x = (F.col("month_index") - last).cast("double")
    y = F.coalesce(F.col("units"), F.lit(0)).cast("double")
    n = float(history_months)
    # Missing months are zeros: sums over x run over the whole window, sums
    # with y only over months with sales.
    xs = [float(i) for i in range(-history_months + 1, 1)]
    sx, sxx = sum(xs), sum(v * v for v in xs)
    g = units.groupBy("product_id").agg(F.sum(F.when(recent, y).otherwise(0.0)).alias("sy"),
                                        F.sum(F.when(recent, x * y).otherwise(0.0)).alias("sxy"),
                                        F.count(F.when(recent, 1)).alias("months_with_sales"))
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(n * sxx - sx * sx)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    forecast = F.greatest(intercept + slope * F.lit(1.0), F.lit(0.0))
    return g.select(F.col("product_id").cast("int"),
                    F.lit(last + 1).cast("int").alias("forecast_month_index"),
                    ((F.lit(last + 1) / 12).cast("int")).alias("forecast_year"),
                    (F.lit(last + 1) % 12 + 1).cast("int").alias("forecast_month"),
                    "months_with_sales",
                    (F.col("sy") / F.lit(n)).alias("baseline"),
                    slope.alias("trend_per_month"),
                    forecast.alias("forecast_units"))
