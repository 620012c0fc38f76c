"""Periods in which a term suddenly fills the archive's mail."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def burst_days(held: np.ndarray, messages: np.ndarray) -> np.ndarray:
    """True for each day that bursts in the cheapest sequence of states.

    ``held`` counts the messages with the term, ``messages`` all messages of each
    day.  A bursting day expects the term twice as often as the whole archive has
    it.  Going over to a burst costs the logarithm of the number of days.
    """
    calm, burst = day_costs(held, messages)
    change = np.log(len(held))
    best, bursting = 0.0, np.inf  # cheapest costs so far if the last day was calm, or burst
    stays, ends = np.zeros(len(held), bool), np.zeros(len(held), bool)
    for day, (a, b) in enumerate(zip(calm.tolist(), burst.tolist(), strict=True)):
        ends[day], stays[day] = bursting < best, bursting < best + change
        best, bursting = min(best, bursting) + a, min(best + change, bursting) + b
    out, state = np.zeros(len(held), bool), bursting < best
    for day in range(len(held) - 1, -1, -1):
        out[day] = state
        state = stays[day] if state else ends[day]
    return out


def day_costs(held: np.ndarray, messages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each day costs if it is calm, and if it bursts."""
    share = held.sum() / messages.sum()
    return tuple(-held * np.log(q) - (messages - held) * np.log(1 - q) for q in (share, 2 * share))


def term_bursts(lemmatized: DataFrame, days: DataFrame, terms: list[str]) -> DataFrame:
    """``(term, first_day, last_day, messages, weight)`` of each burst of the given terms.

    ``lemmatized`` has ``msg_id`` and ``words``; ``days`` gives ``msg_id`` and
    ``day`` of the messages that have a date.  Days without messages are skipped.
    Terms that no message holds, or at least half of them, have no bursts.

    A term's counts are one number per day, so each term is solved in one task and
    the calendar is sent to all.
    """
    calendar = days.join(lemmatized.select("msg_id"), "msg_id").groupBy("day").agg(F.count("*").alias("n")).orderBy("day").toArrow()
    dates, messages = calendar["day"].combine_chunks(), calendar["n"].to_numpy()
    place = {day: i for i, day in enumerate(dates.to_pylist())}
    wanted = F.array_intersect("words", F.array(*map(F.lit, terms)).cast("array<string>"))
    # Whole messages meet their days, so that the join moves no row per term.
    dated = lemmatized.select("msg_id", wanted.alias("terms")).join(days, "msg_id")
    counts = dated.select("day", F.explode("terms").alias("term")).groupBy("term", "day").agg(F.count("*").alias("n"))
    result = pa.schema([("term", pa.string()), ("first_day", pa.date32()), ("last_day", pa.date32()), ("messages", pa.int64()),
                        ("weight", pa.float64())])

    def solve(group: pa.Table) -> pa.Table:
        held = np.zeros(len(messages), np.int64)
        held[[place[day] for day in group["day"].to_pylist()]] = group["n"].to_numpy()
        if 2 * held.sum() >= messages.sum():
            return result.empty_table()
        calm, burst = day_costs(held, messages)
        edges = np.flatnonzero(np.diff(burst_days(held, messages), prepend=False, append=False))
        rows = [{"term": group["term"][0].as_py(), "first_day": dates[a].as_py(), "last_day": dates[b - 1].as_py(),
                 "messages": int(held[a:b].sum()), "weight": float((calm - burst)[a:b].sum())}
                for a, b in edges.reshape(-1, 2).tolist()]
        return pa.Table.from_pylist(rows, schema=result)

    return counts.groupBy("term").applyInArrow(solve, "term string, first_day date, last_day date, messages long, weight double")
