"""Result tables read from append-only write logs.

The ratio table and the bot table are logs of writes ``(namespace, ip,
window_end, ...)``. A reader resolves the latest write per key ("last write
wins") and applies the time-to-live on read: a write is live at ``as_of``
when ``window_end <= as_of < window_end + ttl``. Each resolution is one
aggregation with map-side partial aggregation, so an address written
millions of times costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.functions.times import epoch_seconds_utc
from clickwatch.operators.matching import with_latest_mark


def _seconds(col: str) -> Column:
    return epoch_seconds_utc(F.col(col))


def writes_of(writes: DataFrame, table_name: str) -> DataFrame:
    """Writes to one table with an ip, and ``window_end`` as epoch seconds."""
    return (writes.filter((F.col("table_name") == F.lit(table_name)) & F.col("ip").isNotNull())
            .withColumn("window_end", _seconds("window_end")))


def live_filter(as_of: int, ttl_s: int, time_col: str = "window_end") -> Column:
    """A write is visible from its time until ``ttl_s`` seconds later."""
    t = F.col(time_col)
    return (t <= F.lit(as_of)) & (F.lit(as_of) < t + F.lit(ttl_s))


def expire_rows(writes: DataFrame, as_of: int, ttl_s: int) -> DataFrame:
    """Writes of both tables still live at ``as_of``, null ips and replays included."""
    w = writes.withColumn("window_end", _seconds("window_end"))
    return (w.filter(live_filter(as_of, ttl_s))
            .select("write_id", "namespace", "table_name", "ip", "ctr", "window_end"))


def latest_ctr(ctr_writes: DataFrame, keys: tuple[str, ...] = ("namespace", "ip")) -> DataFrame:
    """Latest ratio per key: greatest window end, then written_at, then write_id.

    NaN and infinite ratios are kept as written.
    """
    latest = F.max(F.struct("window_end", "written_at", "write_id", "ctr")).alias("w")
    return (ctr_writes.groupBy(*keys).agg(latest)
            .select(*keys, F.col("w.ctr").alias("ctr"), F.col("w.window_end").alias("window_end")))


def upsert_ctr(writes: DataFrame) -> DataFrame:
    """The ratio table without expiry: one row per namespace and ip."""
    return latest_ctr(writes_of(writes, "ctr"))


def upsert_bots(writes: DataFrame) -> DataFrame:
    """The bot table without expiry: one row per flagged namespace and ip.

    A clean window writes no bot row, so it never removes an ip.
    """
    return (writes_of(writes, "bots").groupBy("namespace", "ip")
            .agg(F.max("window_end").alias("last_window_end"), F.count("*").alias("n_writes")))


def compact_writes(writes: DataFrame, cutoff: int, ttl_s: int) -> DataFrame:
    """The writes that a reader of the ratio or bot table can still see at ``cutoff`` or later.

    Per namespace, table and ip these are the last write of each window that
    ends after ``cutoff``, and of the older windows the newest one that is
    still live. Both are the greatest of a group, so one aggregation finds
    them. Writes without an ip are never read. All columns stay as written;
    compacting again changes nothing.
    """
    end, at = F.col("window_end"), F.timestamp_seconds(F.lit(cutoff))
    readable = writes.filter(F.col("table_name").isin("ctr", "bots") & F.col("ip").isNotNull()
                             & (end > F.timestamp_seconds(F.lit(cutoff - ttl_s))))
    order = ["window_end", "written_at", "write_id"]
    others = [c for c in writes.columns if c not in (*order, "namespace", "table_name", "ip")]
    last = F.max(F.struct(*order, *others)).alias("last")
    return (readable.groupBy("namespace", "table_name", "ip", F.when(end > at, end).alias("open_window")).agg(last)
            .select("namespace", "table_name", "ip", "last.*").select(*writes.columns))


def live_bots(writes: DataFrame, as_of: int, ttl_s: int) -> DataFrame:
    """Bot table as read at ``as_of``: ips whose latest bot write is still live."""
    return (writes_of(writes, "bots").filter(live_filter(as_of, ttl_s))
            .groupBy("namespace", "ip").agg(F.max("window_end").alias("last_window_end"))
            .withColumn("expires_at", F.col("last_window_end") + F.lit(ttl_s)))


def live_ctr(writes: DataFrame, as_of: int, ttl_s: int) -> DataFrame:
    """Ratio table as read at ``as_of``: latest live ratio per namespace and ip."""
    return (latest_ctr(writes_of(writes, "ctr").filter(live_filter(as_of, ttl_s)))
            .withColumn("expires_at", F.col("window_end") + F.lit(ttl_s)))


def live_bots_by_write_time(writes: DataFrame, as_of: int, ttl_s: int) -> DataFrame:
    """Bot rows that expire ``ttl_s`` after they were written, as a store with TTL does.

    Times are compared in microseconds; replays refresh the expiry.
    """
    w = writes.filter((F.col("table_name") == F.lit("bots")) & F.col("ip").isNotNull())
    us = F.unix_micros(F.col("written_at"))
    as_of_us, ttl_us = F.lit(as_of * 1_000_000), F.lit(ttl_s * 1_000_000)
    return (w.filter((us <= as_of_us) & (as_of_us < us + ttl_us))
            .groupBy("namespace", "ip").agg(F.max("written_at").alias("last_written_at"))
            .withColumn("expires_at", F.col("last_written_at") + F.make_interval(secs=F.lit(ttl_s))))


def blocked_events(events: DataFrame, writes: DataFrame, ttl_s: int) -> DataFrame:
    """``events`` with ``blocked`` and ``last_written_at``: would the bot table have turned them away?

    A write blocks its ip from the moment it was written until ``ttl_s``
    seconds later. Events have whole seconds, so a write counts from the first
    whole second it is visible in.
    """
    bots = writes.filter((F.col("table_name") == "bots") & F.col("ip").isNotNull()).select(
        "ip", "written_at", (-F.floor(-F.unix_micros("written_at") / F.lit(1_000_000))).alias("event_time"))
    return (with_latest_mark(events, bots, ["ip"], "event_time", ttl_s - 1, F.col("written_at"), "last_written_at")
            .withColumn("blocked", F.col("last_written_at").isNotNull()))


def bot_list_changes(writes: DataFrame, t1: int, t2: int, ttl_s: int) -> DataFrame:
    """Ips that entered (``added``) or left (``removed``) the live bot list between t1 and t2."""
    b = writes_of(writes, "bots")
    flags = (b.groupBy("namespace", "ip")
             .agg(F.max(live_filter(t1, ttl_s).cast("int")).alias("at1"),
                  F.max(live_filter(t2, ttl_s).cast("int")).alias("at2")))
    return (flags.filter(F.col("at1") != F.col("at2"))
            .select("namespace", "ip",
                    F.when(F.col("at2") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change")))


def namespace_reconciliation(writes: DataFrame, as_of: int, ttl_s: int,
                             left: str = "dstream", right: str = "dataframe") -> DataFrame:
    """Compare two namespaces' live tables per ip; ``agree`` treats null = null and NaN = NaN."""
    bots = live_bots(writes, as_of, ttl_s).select("namespace", "ip", F.lit(True).alias("bot"))
    ctrs = live_ctr(writes, as_of, ttl_s).select("namespace", "ip", "ctr")
    both = (bots.join(ctrs, ["namespace", "ip"], "full")
            .filter(F.col("namespace").isin(left, right)))
    wide = both.groupBy("ip").agg(
        F.max(F.when(F.col("namespace") == left, F.col("bot"))).alias(f"bot_{left}"),
        F.max(F.when(F.col("namespace") == right, F.col("bot"))).alias(f"bot_{right}"),
        F.max(F.when(F.col("namespace") == left, F.col("ctr"))).alias(f"ctr_{left}"),
        F.max(F.when(F.col("namespace") == right, F.col("ctr"))).alias(f"ctr_{right}"))
    bl = F.coalesce(F.col(f"bot_{left}"), F.lit(False))
    br = F.coalesce(F.col(f"bot_{right}"), F.lit(False))
    cl, cr = F.col(f"ctr_{left}"), F.col(f"ctr_{right}")
    same_ctr = cl.eqNullSafe(cr) | (F.isnan(cl) & F.isnan(cr))
    return wide.select("ip", bl.alias(f"bot_{left}"), br.alias(f"bot_{right}"),
                       cl.alias(f"ctr_{left}"), cr.alias(f"ctr_{right}"),
                       ((bl == br) & F.coalesce(same_ctr, F.lit(False))).alias("agree"))


def store_write_lag(writes: DataFrame, late_s: int = 30) -> DataFrame:
    """Per namespace, table and hour of window end: writes, late writes, lag, replay copies.

    Lag is ``written_at - window_end`` in seconds. Because rows expire a fixed
    time after their window end, a late write spends that much less time
    live. Replay copies are writes beyond the first of the same
    ``(namespace, table_name, ip, window_end, ctr)``, counted by one more
    aggregation over distinct write contents.
    """
    lag = (F.unix_micros("written_at") - F.unix_micros("window_end")) / F.lit(1_000_000.0)
    w = writes.select("namespace", "table_name", "ip", "ctr",
                      epoch_seconds_utc(F.col("window_end")).alias("window_end"), lag.alias("lag_s"))
    hour = (F.col("window_end") - F.pmod(F.col("window_end"), F.lit(3600))).alias("hour")
    per_content = (w.groupBy("namespace", "table_name", hour, "ip", "window_end", "ctr")
                   .agg(F.count("*").alias("n"), F.count_if(F.col("lag_s") > F.lit(late_s)).alias("late"),
                        F.max("lag_s").alias("max_lag"), F.sum("lag_s").alias("sum_lag")))
    return (per_content.groupBy("namespace", "table_name", "hour")
            .agg(F.sum("n").cast("bigint").alias("n_writes"), F.sum("late").cast("bigint").alias("n_late"),
                 F.max("max_lag").alias("max_lag_s"), (F.sum("sum_lag") / F.sum("n")).alias("mean_lag_s"),
                 (F.sum("n") - F.count("*")).cast("bigint").alias("n_replay_copies")))
