"""Top-down revenue forecasting.

State-level monthly revenue is too noisy to estimate seasonality or trend, so both are estimated from
the total across states. That forecast is then allocated to states by their recent revenue share.
"""

from __future__ import annotations

from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.measures import cast_money, total
from orderloom.scratch import checkpoint

# When computing a state's share, a month's weight is multiplied by this factor for each year of age.
YEARLY_DECAY = 0.7


def forecast_revenue(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return ``forecast`` and ``actual`` revenue per state for twelve months, starting with the ``cutoff`` month.

    Only complete months before the cutoff are used for fitting.
    """
    start_month_sql = f"DATE'{cutoff.replace(day=1).isoformat()}'"
    # A month's age is 1 for the last month of history, and 0 or less for the months to forecast.
    age = F.expr(
        f"CAST(months_between({start_month_sql}, trunc(order_date, 'month')) AS int) AS age"
    )
    monthly_revenue = checkpoint(
        orders.groupBy("state", age).agg(
            total("sales_total").alias("revenue"),
            F.min("order_date").alias("first_day"),
        )
    ).withColumn("sold", F.expr("IF(age > 0, greatest(double(revenue), 0D), 0D)"))

    # Only one row per calendar month is collected to the driver.
    history = dict(
        monthly_revenue.filter("age > 0").groupBy("age").sum("sold").collect()
    )
    weighted_total = sum(
        revenue * YEARLY_DECAY ** (age / 12) for age, revenue in history.items()
    )
    total_forecast = forecast_next_year(
        [history.get(age, 0.0) for age in range(max(history, default=0), 0, -1)]
    )

    share = F.expr(f"sum(sold * pow({YEARLY_DECAY}, age / 12))") / (
        weighted_total or 1.0
    )
    shares = (
        monthly_revenue.filter(f"first_day < DATE'{cutoff.isoformat()}'")
        .groupBy("state")
        .agg(share.alias("share"))
    )
    forecasts = shares.select(
        "state", "share", F.posexplode(F.lit(total_forecast)).alias("ahead", "overall")
    )
    actuals = monthly_revenue.selectExpr("state", "-age AS ahead", "revenue")
    return forecasts.join(actuals, ["state", "ahead"], "left").select(
        "state",
        F.expr(f"add_months({start_month_sql}, ahead) AS order_month"),
        F.expr("round(share * overall, 4) AS forecast"),
        cast_money("coalesce(revenue, 0)").alias("actual"),
    )


def forecast_next_year(series: list[float]) -> list[float]:
    """Forecast the next twelve months from last year's total, annual growth and average seasonality."""
    years = [
        series[start : start + 12] for start in range(len(series) % 12, len(series), 12)
    ]
    active_years = [year for year in years if sum(year) > 0]
    if not active_years:
        return [fmean(series[-12:] or [0.0])] * 12
    growth = (sum(active_years[-1]) / sum(active_years[0])) ** (
        1 / max(1, len(active_years) - 1)
    )
    level = sum(years[-1]) * growth
    return [
        level * fmean(year[month] / sum(year) for year in active_years)
        for month in range(12)
    ]
