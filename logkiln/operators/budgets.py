"""Error budget burn rates per service.

Alarms follow the multiwindow rule of The Site Reliability Workbook (Beyer et al., 2018). The long
window confirms that budget consumption is significant, and the short window that it is ongoing.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions.events import is_failure, all_not_null
from logkiln.functions.times import HOUR, MINUTE, floor_time, time_bucket_index

_STEP = 5 * MINUTE
_PERIODS = {
    "burn_5m": _STEP,
    "burn_30m": 30 * MINUTE,
    "burn_1h": HOUR,
    "burn_6h": 6 * HOUR,
}

# These rates consume 2% of a 30-day budget in one hour and 5% in six hours, respectively.
_FAST_BURN = 14.4
_SLOW_BURN = 6.0


def burn_rates(events: DataFrame, budget: float, min_errors: int = 5) -> DataFrame:
    """Compute each service's burn rates at the end of every non-empty five-minute bucket.

    A burn rate of 1 means that the period's failure ratio equals `budget`. `alarm` is 'fast',
    'slow' or null. It requires `min_errors` failures in the last hour, so a single failure in a
    low-traffic service does not trigger it. Window functions run on one row per bucket.
    """
    if not 0 < budget < 1:
        raise ValueError("the budget is a share of events, between 0 and 1")
    service_window = Window.partitionBy("service_name").orderBy(
        time_bucket_index("period_start", _STEP)
    )

    def rolling_sum(column: str, period: timedelta) -> Column:
        return F.sum(column).over(service_window.rangeBetween(1 - period // _STEP, 0))

    def compute_burn_rate(period: timedelta) -> Column:
        return (
            rolling_sum("error_count", period)
            / rolling_sum("event_count", period)
            / budget
        )

    is_fast_burn = F.least("burn_1h", "burn_5m") > _FAST_BURN
    is_slow_burn = F.least("burn_6h", "burn_30m") > _SLOW_BURN
    alarm = F.when(is_fast_burn, "fast").when(is_slow_burn, "slow")
    return (
        events.filter(all_not_null("service_name", "timestamp"))
        .groupBy("service_name", floor_time("timestamp", _STEP).alias("period_start"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_failure()).alias("error_count"),
        )
        .withColumns(
            {name: compute_burn_rate(period) for name, period in _PERIODS.items()}
        )
        .withColumn(
            "alarm", F.when(rolling_sum("error_count", HOUR) >= min_errors, alarm)
        )
    )
