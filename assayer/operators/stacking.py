"""Subscription expiry stacking: a purchase extends an active subscription, or starts a new one after a lapse.

The rule is a recurrence, ``expiry(i) = max(start(i), expiry(i - 1)) + period``, with the closed form

    expiry(i) = i * period + max over j <= i of (start(j) - (j - 1) * period)

The term inside the maximum is the row's *origin*: the time the subscription would have started had it never
lapsed before this row. Stacking therefore reduces to a running count followed by a running maximum, both of
which can be computed in parallel slices regardless of group size.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.times import (
    MS_PER_DAY,
    US_PER_DAY,
    as_utc_timestamp,
    to_utc_date,
)
from assayer.plans.windows import (
    SLICE_COL,
    OrderedGroups,
    RunningAggregate,
    running_count,
    running_max,
    running_sum,
)
from assayer.sources.schemas import EXPIRY_COL

PERIOD_DAYS = 30

# Helper columns available to rules: the number of prior timestamped rows, and the latest start time among them.
PRIOR_ROW_COUNT_COL = "_earlier_rows"
PRIOR_LATEST_COL = "_latest_before"

_TICKS_PER_DAY = {"ms": MS_PER_DAY, "us": US_PER_DAY}


@dataclass(frozen=True)
class Stacking:
    """The stacking rule. Expiries are epoch integers in ``precision``, to which starts are floored.

    ``period_days`` is a number, or the name of a positive column that is constant within a chain.
    A day is 24 hours. An expiry that does not fit in 64 bits is null.
    """

    period_days: int | str = PERIOD_DAYS
    precision: str = "ms"

    def __post_init__(self) -> None:
        if self.precision not in _TICKS_PER_DAY:
            raise ValueError(f"precision must be 'ms' or 'us', not {self.precision!r}")
        if isinstance(self.period_days, int) and self.period_days < 1:
            raise ValueError("period_days must be positive")

    @property
    def extra_columns(self) -> set[str]:
        """Input columns that the rule reads in addition to the start time."""
        return {self.period_days} if isinstance(self.period_days, str) else set()

    def prepare(self, groups: OrderedGroups, start: Column) -> OrderedGroups:
        """Add any columns that ``memory`` needs beyond ``PRIOR_ROW_COUNT_COL`` and ``PRIOR_LATEST_COL``."""
        return groups

    def memory(self, start: Column) -> RunningAggregate:
        """Return the running aggregate that holds the rule's state: by default, the maximum origin of prior rows."""
        return running_max(self.origin(start)).before()

    def result(self, start: Column, state: Column) -> Column:
        """Return the output value for a timestamped row, given the ``state`` computed by ``memory``."""
        return self.shifted(
            F.greatest(state, self.origin(start)), F.col(PRIOR_ROW_COUNT_COL) + 1
        )

    def origin(self, start: Column) -> Column:
        """Return the start time shifted back by one period per prior timestamped row."""
        return self.shifted(self.ticks(start), -F.col(PRIOR_ROW_COUNT_COL))

    def ticks(self, time: Column) -> Column:
        """Convert a timestamp to an epoch integer in ``precision`` units."""
        return F.unix_millis(time) if self.precision == "ms" else F.unix_micros(time)

    def shifted(self, epoch_time: Column, periods: Column | int) -> Column:
        """Shift an epoch integer by a number of periods, returning null only if the result overflows 64 bits.

        The offset is added in two halves, since the full offset can overflow even when the result does not.
        """
        period = (
            F.col(self.period_days)
            if isinstance(self.period_days, str)
            else F.lit(self.period_days)
        )
        offset_days = F.try_multiply(F.lit(periods).cast("bigint"), period)
        ticks_per_day = F.lit(_TICKS_PER_DAY[self.precision])
        half_offset = F.shiftright(offset_days, 1)
        return F.try_add(
            F.try_add(epoch_time, F.try_multiply(half_offset, ticks_per_day)),
            F.try_multiply(offset_days - half_offset, ticks_per_day),
        )


@dataclass(frozen=True)
class ResumedStacking(Stacking):
    """Rule that resumes stacking from a previous expiry.

    A single seed row with a null start time replaces all earlier rows and carries their last expiry.
    """

    paid_until: str = "paid_until"

    @property
    def extra_columns(self) -> set[str]:
        return super().extra_columns | {self.paid_until}

    def memory(self, start: Column) -> RunningAggregate:
        return running_max(F.coalesce(self.origin(start), self.paid_until)).before()


class RowNumbering(Stacking):
    """Rule that returns a row's 1-based position among the timestamped rows of its group, instead of its expiry."""

    def result(self, start: Column, state: Column) -> Column:
        return F.col(PRIOR_ROW_COUNT_COL) + 1


def apply_stacking_rules(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    rules: Mapping[str, Stacking],
    start: str = "created_at",
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Add one column per rule using a single shuffle. See ``stack_expiry`` for the arguments."""
    start_ts = as_utc_timestamp(df, start)

    def add_row_weight(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_rows", start_ts.isNotNull().cast("int"))

    groups = OrderedGroups.of(
        add_row_weight(df),
        by,
        [*order_by, start],
        totals_from and add_row_weight(totals_from),
    )
    if groups.order_by[0] == start:
        group_cols = dict.fromkeys(
            [*by, *(name for rule in rules.values() for name in rule.extra_columns)]
        )
        groups = groups.condense_hot_rows(
            partial(
                _aggregate_by_day,
                time=start_ts,
                kept=group_cols,
                order_by=groups.order_by,
            )
        )

    state_cols = {name: f"_memory_{name}" for name in rules}
    groups = groups.running(
        **{
            PRIOR_ROW_COUNT_COL: running_sum("_rows").before(),
            PRIOR_LATEST_COL: running_max(start_ts).before(),
        }
    )
    for rule in dict.fromkeys(rules.values()):
        groups = rule.prepare(groups, start_ts)
    groups = groups.running(
        **{state_cols[name]: rule.memory(start_ts) for name, rule in rules.items()}
    )
    results = {
        name: F.when(
            start_ts.isNotNull(), rule.result(start_ts, F.col(state_cols[name]))
        )
        for name, rule in rules.items()
    }
    return groups.rows.withColumns(results).drop(
        *set(groups.rows.columns) - {*df.columns, *rules}
    )


def _aggregate_by_day(
    rows: DataFrame, time: Column, kept: Collection[str], order_by: Sequence[str]
) -> DataFrame:
    """Pre-aggregate each day's purchases to the first purchase and a row count.

    This is sufficient because, in time order, only the first purchase of a day can follow a lapse.
    """
    min_order_exprs = (F.min(name).alias(name) for name in order_by if name not in kept)
    daily_groups = rows.groupBy(*kept, SLICE_COL, to_utc_date(time).alias("_day"))
    return daily_groups.agg(*min_order_exprs, F.sum("_rows").alias("_rows")).drop(
        "_day"
    )


def stack_expiry(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    start: str = "created_at",
    out: str = "expire_ms",
    rule: Stacking = Stacking(),
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Add each purchase's expiry as ``out``, keeping all other columns.

    Rows are grouped by ``by`` (one global group if it is empty) and processed in ``order_by`` order, which
    need not be chronological. A row with a null ``start`` gets a null expiry and does not add a period.
    ``totals_from`` is a cheaper-to-compute DataFrame of the same purchases; see ``OrderedGroups.of``.
    """
    return apply_stacking_rules(df, by, order_by, {out: rule}, start, totals_from)


def fill_expiry(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    start: str = "created_at",
    stored: str = EXPIRY_COL,
    out: str = "expire_ms",
    period_days: int | str = PERIOD_DAYS,
) -> DataFrame:
    """Compute expiries like ``stack_expiry``, but preserve any ``stored`` expiry and continue stacking from it.

    Each stored value starts a new segment within its group. Origins are compared by segment first, so a
    stored value overrides all earlier rows, even when it shortens the subscription.
    """
    rule = Stacking(period_days)
    start_ts = as_utc_timestamp(df, start)
    stored_expiry = rule.ticks(as_utc_timestamp(df, stored))
    cumulative_purchases = F.col(PRIOR_ROW_COUNT_COL) + 1
    origin = F.struct(
        "_segment",
        F.coalesce(
            rule.shifted(stored_expiry, -cumulative_purchases), rule.origin(start_ts)
        ).alias("origin"),
    )
    groups = (
        OrderedGroups.of(df, by, [*order_by, start, stored])
        .running(
            **{PRIOR_ROW_COUNT_COL: running_count(start_ts).before()},
            _segment=running_count(F.when(start_ts.isNotNull(), stored_expiry)),
        )
        .running(_latest=running_max(F.when(start_ts.isNotNull(), origin)))
    )
    expiry = F.coalesce(
        stored_expiry,
        F.when(
            start_ts.isNotNull(),
            rule.shifted(F.col("_latest.origin"), cumulative_purchases),
        ),
    )
    return groups.rows.withColumn(out, expiry).drop(
        PRIOR_ROW_COUNT_COL, "_segment", "_latest"
    )
