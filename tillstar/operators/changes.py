"""Applying change feeds: the latest row per key (type 1) or every version (type 2).

Both merges work on a ledger: the table's rows, each with the id of the change that wrote it, plus
hidden rows for deletions and for changes that altered nothing. That memory is what makes the
outcome independent of how changes are batched, ordered or repeated.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from tillstar.functions.dates import utc_date
from tillstar.operators.joins import balanced_join, prefilter_by_keys
from tillstar.operators.ranking import greatest_per_key
from tillstar.operators.timeline import Timeline, to_epoch_micros
from tillstar.periods import Period
from tillstar.storage.scratch import materialize

START = "__START_AT"
END = "__END_AT"

CHANGE_ID = "_change_id"
IS_DELETION = "_is_deletion"
IS_VISIBLE = "_is_visible"
LEDGER_COLUMNS = (CHANGE_ID, IS_DELETION, IS_VISIBLE)


@dataclass(frozen=True)
class ChangeFeed:
    """How to read a feed in which each change carries the whole new row.

    Changes are ordered by the timestamp `changed_at`, then by the integer `change_id`. Those with
    a null key are ignored. A history gets a new version when a `tracked` column changes; by
    default that is any column but the keys and `changed_at`.
    """

    keys: tuple[str, ...]
    changed_at: str
    change_id: str = "change_id"
    delete_flag: str | None = None
    tracked: tuple[str, ...] | None = None


@dataclass(frozen=True)
class MergeResult:
    """A merge into the ledger `before`: all rows of the keys that changed, which is all a writer needs."""

    before: DataFrame
    rewritten: DataFrame
    feed: ChangeFeed

    @property
    def untouched(self) -> DataFrame:
        # Once written, few keys are seen to be few, and the stored rows need not be shuffled.
        changed = materialize(
            self.rewritten.select(*self.feed.keys).distinct(), "changed-keys"
        )
        others = balanced_join(
            self.before, changed, self.feed.keys, "left_anti", [self.feed.changed_at]
        )
        return others.select(*self.before.columns)

    @property
    def ledger(self) -> DataFrame:
        """The whole ledger afterwards."""
        return self.untouched.unionByName(self.rewritten)


def init_ledger(table: DataFrame) -> DataFrame:
    """The ledger of a table to which no change has been applied yet."""
    return table.withColumns(
        {
            CHANGE_ID: lit(None).cast("bigint"),
            IS_DELETION: lit(False),
            IS_VISIBLE: lit(True),
        }
    )


def visible_rows(ledger: DataFrame) -> DataFrame:
    """The table that a ledger stands for."""
    return ledger.where(IS_VISIBLE).drop(*LEDGER_COLUMNS)


def upsert(ledger: DataFrame, changes: DataFrame, feed: ChangeFeed) -> MergeResult:
    """Let each key's latest change replace all its stored rows, unless one of those is later.

    Stored rows whose key is null or has no change stay as they are, repeats included.
    """
    order = [feed.changed_at, CHANGE_ID]
    entries = _entries(changes, feed).select(*ledger.columns)
    # Stored rows compete with the changes, but need no values: where they win, nothing happens.
    stored = prefilter_by_keys(ledger.select(*feed.keys, *order), entries, feed.keys)
    rivals = entries.unionByName(
        stored.withColumn("_stays", lit(True)), allowMissingColumns=True
    )
    latest = greatest_per_key(rivals, feed.keys, [*order, "_stays"])
    return MergeResult(
        ledger, latest.where("_stays IS NULL").select(*ledger.columns), feed
    )


def merge_history(
    ledger: DataFrame, changes: DataFrame, feed: ChangeFeed
) -> MergeResult:
    """Work changes into a history whose versions are valid from `__START_AT` until `__END_AT`.

    The versions of each changed key are derived again from all its events, so a late change can
    split a closed version or give meaning to a change that had altered nothing. At one instant,
    the highest change id counts, else a stored ending, else a stored version.
    """
    keys, at = feed.keys, to_epoch_micros(START)
    entries = _entries(changes, feed).withColumns(
        {START: col(feed.changed_at), END: lit(None).cast("timestamp")}
    )
    times = ledger.select(*keys, START).unionByName(entries.select(*keys, START))
    timeline = Timeline.plan(times, keys, at)

    stored = balanced_join(ledger, changes, keys, "left_semi", [START])
    events = _add_implicit_deletions(stored, timeline).unionByName(
        entries.select(*ledger.columns)
    )
    events = greatest_per_key(
        events.drop(END), [*keys, START], [CHANGE_ID, IS_DELETION]
    )
    versions = _derive_versions(events, _tracked_columns(ledger, feed), timeline)
    return MergeResult(ledger, versions.select(*ledger.columns), feed)


def get_end_of_day_states(
    opening: DataFrame, changes: DataFrame, feed: ChangeFeed, period: Period
) -> DataFrame:
    """The rows that `upsert` leaves at the end of some UTC day of `period`, from `first_day` to `last_day`.

    Changes count on the day when they were made, whenever they arrived. They are cut down to one per
    key and day before anything else, so a key that changes all the time is no larger than any other.
    """
    keys, at = list(feed.keys), feed.changed_at
    dated = _entries(changes, feed).withColumn(
        "first_day", greatest(utc_date(at), lit(period.first))
    )
    due = dated.where(col("first_day") <= period.last).select(
        *opening.columns, *LEDGER_COLUMNS, "first_day"
    )
    stored = opening.groupBy(keys).agg(F.max(at).alias("_stored_at"))
    daily = greatest_per_key(due, [*keys, "first_day"], [at, CHANGE_ID]).join(
        stored, keys, "left"
    )
    winners = daily.where(isnull("_stored_at") | (col(at) >= col("_stored_at")))

    following = lead("first_day").over(Window.partitionBy(*keys).orderBy("first_day"))
    changed = winners.withColumn("_ends", following).where(IS_VISIBLE)
    replaced = winners.groupBy(keys).agg(F.min("first_day").alias("_ends"))
    kept = balanced_join(opening, replaced, keys, "left", [at], unique="right")
    last_day = coalesce(date_sub("_ends", 1), lit(period.last)).alias("last_day")
    spans = changed.select(*opening.columns, "first_day", last_day).union(
        kept.select(*opening.columns, lit(period.first), last_day)
    )
    return spans.where("first_day <= last_day")


def _entries(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    deletion = (
        col(feed.delete_flag).eqNullSafe(True) if feed.delete_flag else lit(False)
    )
    keyed = changes.where(" AND ".join(f"`{key}` IS NOT NULL" for key in feed.keys))
    change_id = col(feed.change_id).cast("bigint")
    return keyed.withColumns(
        {CHANGE_ID: change_id, IS_DELETION: deletion, IS_VISIBLE: ~deletion}
    )


def _tracked_columns(ledger: DataFrame, feed: ChangeFeed) -> list[str]:
    untracked = {*feed.keys, feed.changed_at, START, END, *LEDGER_COLUMNS}
    return list(
        feed.tracked or (name for name in ledger.columns if name not in untracked)
    )


def _add_implicit_deletions(stored: DataFrame, timeline: Timeline) -> DataFrame:
    """Add a deletion for each stored version that ends before the key's next row starts."""
    rows = timeline.with_next(stored, "_next_start", col(START), to_epoch_micros(START))
    is_followed = (col("_next_start") <= col(END)).eqNullSafe(True)
    just_ends = col(END).isNotNull() & ~is_followed
    copies = when(just_ends, expr("array(false, true)")).otherwise(expr("array(false)"))
    is_ending = col("_is_ending")
    endings = {
        START: when(is_ending, col(END)).otherwise(col(START)),
        IS_DELETION: is_ending | col(IS_DELETION),
    }
    doubled = rows.withColumn("_is_ending", explode(copies))
    return doubled.withColumns(endings).select(*stored.columns)


def _derive_versions(
    events: DataFrame, tracked: list[str], timeline: Timeline
) -> DataFrame:
    """Hide the events that repeat the one before, and end each version at the next that doesn't."""
    at = to_epoch_micros(START)
    state = when(~col(IS_DELETION), struct(*tracked))
    compared = timeline.with_previous(events, "_before", state, at)
    marked = compared.withColumn("_repeats", state.eqNullSafe(col("_before"))).drop(
        "_before"
    )
    ended = timeline.with_next(marked, END, col(START), at, apart_by=["_repeats"])
    visible = ~col("_repeats") & ~col(IS_DELETION)
    return ended.withColumns({IS_VISIBLE: visible, END: when(visible, col(END))})
