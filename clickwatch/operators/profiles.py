"""Per-IP window profiles: counts, category sets, ratios.

Windows are ``[start, start + window_s)`` with starts on multiples of
``slide_s``; an event at ``t`` belongs to every window with
``start <= t < start + window_s``.

Two exact strategies produce the same profiles:

* **Direct**: each event is copied into each of its windows and the copies
  are aggregated by ``(ip, window)``. Without category sets, events are dealt
  out by ip and stretch of window starts first and copied only then, so the
  copies are never shuffled and a hot IP is still spread over many tasks.
  Cost grows with ``window_s / slide_s``, the copies per event.
* **Sweep**: for long windows (ten minutes sliding by a second puts each
  event into 600 windows) events are first reduced to slide-sized panes per
  ``(ip, category)``; each pane adds and removes its counts at the first
  and after the last window start it covers, and a category adds one
  while any of its panes covers the start. Running sums of these changes
  over window starts give every window's counts. The sums run per
  ``(ip, chunk)`` of window starts, with chunk offsets added from a small
  per-chunk table, so no task ever holds more than one chunk of one IP,
  and a pane's work does not depend on the window length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.functions.times import floor_to
from clickwatch.settings import DetectionSettings

PROFILE_COLUMNS = ("ip", "window_start", "window_end", "clicks", "views", "n_events",
                   "n_categories", "ctr")

# Above this many windows per event the sweep replaces copying.
SWEEP_MIN_WINDOWS = 24
# Events are dealt out to so many tasks at least before they are copied into their windows.
WINDOW_TASKS = 200
# With a known number of events there are more tasks, so that each makes about so many copies at most.
COPIES_PER_TASK = 200_000
# Length of a stretch of window starts, in windows. One event in so many is in two stretches.
STRETCH_WINDOWS = 10


def window_starts(t: Column, window_s: int, slide_s: int) -> Column:
    """Array of the window starts (epoch seconds) of every window holding ``t``."""
    last = floor_to(t, slide_s)
    first = floor_to(t - F.lit(window_s), slide_s) + F.lit(slide_s)
    return F.sequence(first, last, F.lit(slide_s).cast("bigint"))


def window_tasks(settings: DetectionSettings, n_events: int, least: int = WINDOW_TASKS) -> int:
    """How many tasks share the copies of ``n_events`` in their windows, so that none needs more memory as events grow."""
    return max(least, -(-n_events * -(-settings.window_s // settings.slide_s) // COPIES_PER_TASK))


def _fixed_tasks(events: DataFrame, least: int = WINDOW_TASKS) -> int:
    """A number of tasks that Spark keeps. It would join tasks whose rows are small when they are read and grow later."""
    return max(least, int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _dealt_windows(events: DataFrame, settings: DetectionSettings, extra_keys: tuple[str, ...],
                   n_events: int) -> DataFrame:
    """Events copied into their windows, with all rows of an ip and ``stretch`` of window starts in one task.

    The number of tasks is given, because Spark would join small ones and
    does not know how many copies they are about to make.
    """
    window_s, slide_s = settings.window_s, settings.slide_s
    length = slide_s * -(-STRETCH_WINDOWS * window_s // slide_s)
    t = F.col("event_time")
    first, last = floor_to(t - F.lit(window_s), slide_s) + F.lit(slide_s), floor_to(t, slide_s)
    tasks = _fixed_tasks(events, window_tasks(settings, n_events))
    dealt = events.select(*extra_keys, "ip", "category_id", "click", "view", "event_time", F.explode(F.sequence(
        floor_to(first, length), floor_to(last, length), F.lit(length).cast("bigint"))).alias("stretch")
    ).repartition(tasks, "ip", "stretch")
    return dealt.select(*extra_keys, "ip", "category_id", "click", "view", "stretch", F.explode(F.sequence(
        F.greatest(first, F.col("stretch")), F.least(last, F.col("stretch") + F.lit(length - slide_s)),
        F.lit(slide_s).cast("bigint"))).alias("window_start"))


def aggregate_windows(events: DataFrame, settings: DetectionSettings,
                      extra_keys: tuple[str, ...] = (), with_sets: bool = True, n_events: int = 0) -> DataFrame:
    """Direct strategy: counts and (``with_sets``) the sorted category set per ``(ip, window)``.

    Without sets the distinct categories are counted by two hash
    aggregations, per ``(ip, window, category)`` and then per ``(ip, window)``;
    both combine map-side and stay in generated code, where a set-valued
    aggregate would fall back to sorting once a task holds many windows.
    """
    if not with_sets:
        w = _dealt_windows(events, settings, extra_keys, n_events)
        per_category = (w.groupBy(*extra_keys, "ip", "stretch", "window_start", "category_id")
                        .agg(F.sum("click").alias("c"), F.sum("view").alias("v")))
        return (per_category.groupBy(*extra_keys, "ip", "stretch", "window_start")
                .agg(F.sum("c").alias("clicks"), F.sum("v").alias("views"),
                     F.count("category_id").alias("n_categories")).drop("stretch")
                .withColumn("window_end", F.col("window_start") + F.lit(settings.window_s)))
    w = events.select(
        *extra_keys, "ip", "category_id", "click", "view",
        F.explode(window_starts(F.col("event_time"), settings.window_s, settings.slide_s))
         .alias("window_start"))
    return (w.groupBy(*extra_keys, "ip", "window_start")
            .agg(F.sum("click").alias("clicks"), F.sum("view").alias("views"),
                 F.collect_set("category_id").alias("category_set"))
            .withColumn("window_end", F.col("window_start") + F.lit(settings.window_s))
            .withColumn("categories", F.array_sort("category_set"))
            .withColumn("n_categories", F.size("category_set").cast("bigint"))
            .drop("category_set"))


def add_ratio(profile: DataFrame, settings: DetectionSettings) -> DataFrame:
    """Add ``n_events``, ``effective_views`` and ``ctr``.

    The total counts raw clicks and views; ``zero_views`` only replaces a
    zero divisor, so the ratio is always finite.
    """
    views = F.col("views")
    return (profile
            .withColumn("n_events", (F.col("clicks") + views).cast("bigint"))
            .withColumn("effective_views",
                        F.when(views > 0, views.cast("double")).otherwise(F.lit(settings.zero_views)))
            .withColumn("ctr", F.col("clicks").cast("double") / F.col("effective_views")))


def window_profiles(events: DataFrame, settings: DetectionSettings,
                    extra_keys: tuple[str, ...] = (), with_sets: bool = True, n_events: int = 0) -> DataFrame:
    """All IP windows with counts, ``n_categories``, ``ctr`` and, with sets, sorted ``categories``."""
    return add_ratio(aggregate_windows(events, settings, extra_keys, with_sets, n_events), settings)


def sweep_segments(events: DataFrame, settings: DetectionSettings,
                   chunk_s: int | None = None) -> DataFrame:
    """Sweep strategy: constant stretches of window starts per IP.

    Returns ``ip, seg_start, seg_end, clicks, views, n_categories``: every
    window start ``s`` with ``seg_start <= s < seg_end`` (on the slide grid)
    has exactly these counts; stretches without events are dropped.
    Requires the slide to divide the window.
    """
    W, S = settings.window_s, settings.slide_s
    if W % S:
        raise ValueError("the sweep needs a slide that divides the window")
    C = chunk_s or S * -(-max(W, 3600) // S)
    if C < W or C % S:
        raise ValueError("chunk length must be a multiple of the slide and at least the window")
    lit = F.lit

    tasks = _fixed_tasks(events)
    at_pane = (events.withColumn("pane", floor_to(F.col("event_time"), S))
               .withColumn("chunk", F.floor(F.col("pane") / lit(C)).cast("bigint")))
    # Category coverage: a pane starts a run of covered window starts unless an
    # earlier pane of the same (ip, category) lies less than a window before,
    # and ends one unless a later pane lies less than a window after. Panes
    # within a window of a chunk edge are also copied, as neighbours only,
    # into the adjacent chunk, so each chunk sees the neighbours it needs.
    home = F.struct(F.col("chunk").alias("chunk"), lit(False).alias("ghost"))
    to_next = F.when(F.col("pane") >= (F.col("chunk") + 1) * lit(C) - lit(W),
                     F.struct((F.col("chunk") + 1).alias("chunk"), lit(True).alias("ghost")))
    to_prev = F.when(F.col("pane") < F.col("chunk") * lit(C) + lit(W),
                     F.struct((F.col("chunk") - 1).alias("chunk"), lit(True).alias("ghost")))
    copies = at_pane.select("ip", "category_id", "pane", "click", "view", F.explode(
        F.filter(F.array(home, to_next, to_prev), lambda x: x.isNotNull())).alias("k"))
    # Dealt out before they are counted: a task then holds the panes of its share
    # of the chunks, however many events the files have that a task reads.
    copies = (copies.select("ip", "category_id", "pane", "click", "view", "k.chunk", "k.ghost")
              .repartition(tasks, "ip", "category_id", "chunk")
              .groupBy("ip", "category_id", "chunk", "ghost", "pane")
              .agg(F.sum("click").alias("c"), F.sum("view").alias("v")))
    by_cat = Window.partitionBy("ip", "category_id", "chunk").orderBy("pane")
    keyed = (copies.withColumn("prev", F.lag("pane").over(by_cat))
             .withColumn("next", F.lead("pane").over(by_cat)))
    starts_run = (F.col("prev").isNull() | (F.col("pane") - F.col("prev") >= lit(W))).cast("bigint")
    ends_run = (F.col("next").isNull() | (F.col("next") - F.col("pane") >= lit(W))).cast("bigint")
    first_start = F.col("pane") - lit(W - S)
    after_last = F.col("pane") + lit(S)
    zero = lit(0).cast("bigint")

    def change(at, dc, dv, dk):
        return F.struct(at.alias("s"), dc.alias("dc"), dv.alias("dv"), dk.alias("dk"))

    def anchor(at):
        # A zero change at the start of the chunk holding ``at``: running sums
        # then restart per chunk and stretches never cross a chunk edge.
        return change(F.floor(at / lit(C)).cast("bigint") * lit(C), zero, zero, zero)

    changes = keyed.filter(~F.col("ghost")).select("ip", F.explode(F.array(
        change(first_start, F.col("c"), F.col("v"), starts_run),
        change(after_last, -F.col("c"), -F.col("v"), -ends_run),
        anchor(first_start), anchor(after_last))).alias("d")).select("ip", "d.*")
    points = (changes.withColumn("chunk", F.floor(F.col("s") / lit(C)).cast("bigint"))
              .groupBy("ip", "chunk", "s")
              .agg(F.sum("dc").alias("dc"), F.sum("dv").alias("dv"), F.sum("dk").alias("dk"))
              # As a struct, a null ip is a key like any other.
              .withColumn("ip", F.struct("ip")).filter(F.col("chunk").isNotNull()).repartition(tasks, "ip", "chunk"))
    # Chunk totals, the join and the running sums all use this one
    # (ip, chunk) partitioning of the points. The totals read every column
    # (the last change point too), so both branches share one shuffle.
    totals = points.groupBy("ip", "chunk").agg(
        F.sum("dc").alias("tc"), F.sum("dv").alias("tv"), F.sum("dk").alias("tk"),
        F.max("s").alias("last_change"))
    before = Window.partitionBy("ip").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "ip", "chunk",
        F.coalesce(F.sum("tc").over(before), lit(0)).alias("oc"),
        F.coalesce(F.sum("tv").over(before), lit(0)).alias("ov"),
        F.coalesce(F.sum("tk").over(before), lit(0)).alias("ok"))
    run = Window.partitionBy("ip", "chunk").orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    order = Window.partitionBy("ip", "chunk").orderBy("s")
    seg = (points.join(offsets, ["ip", "chunk"])
           .select("ip.ip", F.col("s").alias("seg_start"),
                   F.coalesce(F.lead("s").over(order), (F.col("chunk") + 1) * lit(C)).alias("seg_end"),
                   (F.sum("dc").over(run) + F.col("oc")).alias("clicks"),
                   (F.sum("dv").over(run) + F.col("ov")).alias("views"),
                   (F.sum("dk").over(run) + F.col("ok")).alias("n_categories")))
    return seg.filter((F.col("clicks") + F.col("views") > 0) & (F.col("seg_end") > F.col("seg_start")))


def expand_segments(segments: DataFrame, settings: DetectionSettings) -> DataFrame:
    """One row per window start of each stretch, with ``window_start``/``window_end``."""
    S = settings.slide_s
    return (segments
            .withColumn("window_start", F.explode(F.sequence(
                F.col("seg_start"), F.col("seg_end") - F.lit(S), F.lit(S).cast("bigint"))))
            .withColumn("window_end", F.col("window_start") + F.lit(settings.window_s))
            .drop("seg_start", "seg_end"))


def use_sweep(settings: DetectionSettings) -> bool:
    return settings.window_s % settings.slide_s == 0 and settings.windows_per_event >= SWEEP_MIN_WINDOWS
