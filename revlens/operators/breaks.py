"""Lasting changes of a mean: the cheapest way to cut a series of days into periods."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PENALTY = 3.0


def cut_days(n: np.ndarray, s: np.ndarray, ss: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """The first day of each period, for days with ``n`` values, their sum ``s`` and sum of squares ``ss``.

    The cost of a way to cut is the squared distance of all values from their period's mean, and for each cut ``penalty`` times the values'
    variance times the log of their number.  Equal costs (to 6 decimals) go to fewer cuts, then to the earlier cut.
    """
    days = len(n)
    count, total, squares = (np.append(0, np.cumsum(x)) for x in (n, s, ss))
    mean = total[-1] / count[-1]
    price = penalty * max(squares[-1] / count[-1] - mean * mean, 0.0) * np.log(count[-1])
    rest = np.zeros(days + 1)
    cuts = np.zeros(days + 1, int)
    following = np.full(days + 1, days)
    for start in range(days - 1, -1, -1):
        ends = np.arange(start + 1, days + 1)
        own = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (count[ends] - count[start])
        cost = own + rest[ends]
        near = np.flatnonzero(np.round(cost, 6) == np.round(cost, 6).min())
        best = near[np.argmin(cuts[ends[near]])]
        following[start] = ends[best]
        rest[start] = cost[best] + price
        cuts[start] = cuts[ends[best]] + 1
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def score_periods(scores: DataFrame) -> DataFrame:
    """``(item, period, first_day, last_day, n, mean, change)`` for the periods of each item of ``scores(item, day, score)``.

    Scores are summed by day first, so an item's series has at most one row for each day, however many scores it has.
    """
    value = F.col("score").cast("decimal(38,10)")
    days = scores.groupBy("item", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).cast("double").alias("s"), F.sum(F.col("score") * F.col("score")).alias("ss")
    )

    def cut(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        n, s, ss = (table[c].to_numpy() for c in ("n", "s", "ss"))
        starts = np.array(cut_days(n, s, ss))
        size = np.add.reduceat(n, starts)
        mean = np.add.reduceat(s, starts) / size
        change = [None, *np.diff(mean).tolist()]
        day = table["day"].combine_chunks()
        columns = [
            pa.array([table["item"][0].as_py()] * len(starts), pa.string()), pa.array(range(1, len(starts) + 1), pa.int32()),
            day.take(pa.array(starts)), day.take(pa.array(np.append(starts[1:], len(n)) - 1)), pa.array(size), pa.array(mean), pa.array(change, pa.float64()),
        ]
        return pa.table(columns, ["item", "period", "first_day", "last_day", "n", "mean", "change"])

    return days.groupBy("item").applyInArrow(cut, "item string, period int, first_day date, last_day date, n long, mean double, change double")
