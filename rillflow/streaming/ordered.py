"""Streams that see each key's rows in order of event time, whatever order they arrive in.

A row waits in its key's state until the watermark passes its time, when no earlier row can come any
more. It is then handed to a *walk*: a plain function over the key's next rows in order and a small
memory of those before. A walk can also ask to be woken at a time at which nothing needs to arrive,
which is how deadlines fire while a key is silent. State thus holds a key's memory and the rows newer
than the watermark, and lives in the checkpoint.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from rillflow.functions.time import epoch_to_instant
from rillflow.session import join_path, path_exists

TIME = "event_ts"

# These streams keep several states and timers per key, which Spark's default state store can't.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}

# Spark first starts the processor in a process that doesn't see modules added with addPyFile or --py-files, so
# this module's code is sent along.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# walk(key, memory, rows, until) -> (memory, rows out, time to be woken at or None). ``memory`` is None at first,
# ``rows`` are complete up to ``until`` (epoch ms) and in order.
Walk = Callable[[tuple, tuple | None, list[Row], int], tuple[tuple | None, list[Row], int | None]]


class _InOrder(StatefulProcessor):
    def __init__(self, walk: Walk, rows: StructType, memory: str, order: Sequence[str], unit_ms: int):
        self.walk, self.rows, self.memory_schema, self.order, self.unit_ms = walk, rows, memory, order, unit_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", self.rows)
        self.memory = handle.getValueState("memory", self.memory_schema)

    def _time(self, row: Row) -> int:
        return row[self.order[0]] * self.unit_ms

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new = [Row(*self.rows.names)(*(row[n] for n in self.rows.names)) for row in rows]
        self.waiting.appendList([tuple(r) for r in new])
        self.handle.registerTimer(min(map(self._time, new)))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        until = timerValues.getCurrentWatermarkInMs()
        held = [Row(*self.rows.names)(*r) for r in self.waiting.get()] if self.waiting.exists() else []
        ready = [r for r in held if self._time(r) <= until]
        later = [r for r in held if self._time(r) > until]
        ready.sort(key=lambda r: [(r[c] is not None, r[c]) for c in self.order])
        memory, out, wake = self.walk(key, self.memory.get() if self.memory.exists() else None, ready, until)
        if ready and later:
            self.waiting.put([tuple(r) for r in later])
        elif ready:
            self.waiting.clear()
        if memory is None:
            self.memory.clear()
        else:
            self.memory.update(memory)
        for at in {wake, min(map(self._time, later), default=None)} - {None}:
            self.handle.registerTimer(at)
        return iter(out)

    def close(self) -> None:
        pass


def in_order(stream: DataFrame, keys: Sequence[str], order: Sequence[str], walk: Walk, memory: str, output: str,
             unit: str = "milliseconds") -> DataFrame:
    """Applies ``walk`` to each key's rows in ``order``, whose first column is the event time in epoch ``unit``.

    ``stream`` comes from :func:`timed`. Rows later than its delay are dropped.
    """
    rows = StructType([f for f in stream.schema if f.name not in (TIME, *keys)])
    unit_ms = {"milliseconds": 1, "seconds": 1000}[unit]
    return stream.groupBy(*keys).transformWithState(_InOrder(walk, rows, memory, list(order), unit_ms), output, "append", "eventTime")


def timed(stream: DataFrame, ts: str, delay: str, clock: str | None = None, unit: str = "milliseconds") -> DataFrame:
    """Declares the event time of a stream with the disorder to wait for.

    ``clock`` is a folder of ticks (see :func:`tick`): rows without a key that only move event time on.
    """
    if clock is not None:
        if not path_exists(stream.sparkSession, clock):
            tick(stream.sparkSession, clock, 0)
        ticks = stream.sparkSession.readStream.schema("tick BIGINT").parquet(clock)
        empty = [F.col("tick").cast(f.dataType).alias(f.name) if f.name == ts else F.lit(None).cast(f.dataType).alias(f.name) for f in stream.schema]
        stream = stream.unionByName(ticks.select(*empty))
    return stream.withColumn(TIME, epoch_to_instant(ts, unit)).withWatermark(TIME, delay)


def tick(spark: SparkSession, clock: str, ts: int) -> None:
    """Tells the streams on ``clock`` that event time has reached ``ts`` (in their own unit), as when no more rows will come."""
    spark.createDataFrame([(ts,)], "tick BIGINT").coalesce(1).write.mode("append").parquet(clock)


# ---------------------------------------------------------------------------------------------
# Walks
# ---------------------------------------------------------------------------------------------

def rising(hold_ms: int = 5_000) -> Walk:
    """Deadlines of rises that no flat or falling reading follows in time (see ``operators.sensors.rising_alert``).
    Memory: the last value and the armed deadline."""
    alert = Row("id", "deadline")

    def walk(key, memory, rows, until):
        last, deadline = memory or (0, None)
        out = []
        for row in rows:
            if row.vc is None:
                continue
            if deadline is not None and row.ts > deadline:
                out.append(alert(key[0], deadline))
                deadline = None
            if row.vc <= last:
                deadline = None
            elif deadline is None:
                deadline = row.ts + hold_ms
            last = row.vc
        if deadline is not None and deadline <= until:
            out.append(alert(key[0], deadline))
            deadline = None
        return (last, deadline), out, deadline
    return walk


RISING_MEMORY, RISING_OUTPUT = "last INT, deadline BIGINT", "id STRING, deadline BIGINT"


def trailing_maxima(range_ms: int) -> Walk:
    """Each reading with the largest value in the range up to its time. Memory: the values that can still
    be the largest of a later range, which fall with time."""
    result = Row("reading_id", "id", "ts", "max_v")

    def walk(key, memory, rows, until):
        times, values = map(list, memory or ([], []))
        out, at, start = [], 0, 0
        while at < len(rows):
            ts, same = rows[at].ts, at
            while at < len(rows) and rows[at].ts == ts:
                if rows[at].vc is not None:
                    while len(values) > start and values[-1] <= rows[at].vc:
                        times.pop(), values.pop()
                    times.append(ts), values.append(rows[at].vc)
                at += 1
            while start < len(times) and times[start] < ts - range_ms:
                start += 1
            largest = values[start] if start < len(values) else None
            out += [result(r.reading_id, key[0], ts, largest) for r in rows[same:at]]
        return (times[start:], values[start:]), out, None
    return walk


MAXIMA_MEMORY, MAXIMA_OUTPUT = "times ARRAY<BIGINT>, vals ARRAY<INT>", "reading_id BIGINT, id STRING, ts BIGINT, max_v INT"


def matching(expire_ms: int | None = None) -> Walk:
    """Matches of pays and receipts (see ``operators.payments``). Memory: the one pending record, if any."""
    match = Row("tx_id", "order_id", "pay_line_no", "receipt_line_no", "pay_channel", "pay_time", "receipt_time")

    def walk(key, memory, rows, until):
        out = []
        pending = Row("side", "line_no", "event_time", "order_id", "pay_channel")(*memory) if memory else None
        for row in rows:
            if pending is not None and expire_ms is not None and (row.event_time - pending.event_time) * 1000 > expire_ms:
                pending = None
            if pending is None or pending.side == row.side:
                pending = row
                continue
            pay, receipt = (row, pending) if row.side == 0 else (pending, row)
            out.append(match(key[0], pay.order_id, pay.line_no, receipt.line_no, receipt.pay_channel, pay.event_time, receipt.event_time))
            pending = None
        if pending is None:
            return None, out, None
        ends = None if expire_ms is None else pending.event_time * 1000 + expire_ms + 1
        if ends is not None and ends <= until:
            return None, out, None
        return (pending.side, pending.line_no, pending.event_time, pending.order_id, pending.pay_channel), out, ends
    return walk


MATCH_MEMORY = "side INT, line_no BIGINT, event_time BIGINT, order_id BIGINT, pay_channel STRING"
MATCH_OUTPUT = ("tx_id STRING, order_id BIGINT, pay_line_no BIGINT, receipt_line_no BIGINT, pay_channel STRING, "
                "pay_time BIGINT, receipt_time BIGINT")


def outages(limit_ms: int) -> Walk:
    """Silences of more than ``limit_ms``: an alert once event time is past the limit, and the same row again
    with ``back_ts`` when the key is heard again. Memory: the time of the last row."""
    outage = Row("id", "last_ts", "alert_time", "back_ts")

    def walk(key, memory, rows, until):
        last = memory[0] if memory else None
        found = {}
        for row in rows:
            if last is not None and row.ts - last > limit_ms:
                found[last] = outage(key[0], last, last + limit_ms, row.ts)
            last = row.ts
        if last is not None and last + limit_ms < until:
            found[last] = outage(key[0], last, last + limit_ms, None)
            return (last,), list(found.values()), None
        return (last,), list(found.values()), last + limit_ms + 1
    return walk


OUTAGE_MEMORY, OUTAGE_OUTPUT = "last BIGINT", "id STRING, last_ts BIGINT, alert_time BIGINT, back_ts BIGINT"


def charged_clicks(pause_s: int) -> Walk:
    """Clicks and charged clicks per day of one user on one ad. A click is charged if it comes at least ``pause_s``
    after the last charged one. Memory: the time of that one."""
    result = Row("ad_id", "day", "clicks", "charged")

    def walk(key, memory, rows, until):
        last = memory[0] if memory else None
        clicks, charged = Counter(), Counter()
        for row in rows:
            day = row.ts // 86_400
            clicks[day] += 1
            if last is None or row.ts >= last + max(pause_s, 1):
                charged[day] += 1
                last = row.ts
        return (last,), [result(key[1], day, n, charged[day]) for day, n in clicks.items()], None
    return walk


CLICK_MEMORY, CLICK_OUTPUT = "last BIGINT", "ad_id BIGINT, day BIGINT, clicks BIGINT, charged BIGINT"
