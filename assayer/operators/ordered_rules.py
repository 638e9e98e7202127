"""Apply a stateful row-by-row rule to ordered groups, for logic that SQL cannot express.

Rows stream through Python in Arrow batches, so no group is ever held in memory. A hot group is split into
slices that run in parallel once their entry states are known. Those states are computed in one of three ways:

* a prefix scan, if the caller provides composable ``Transitions`` for the rule;
* a pass over the few rows that can change the state, if the caller can select them;
* otherwise, sequential propagation from slice to slice, in tasks of bounded size.
"""

import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.plans.lineage import materialize
from assayer.plans.shipping import runs_on_executors
from assayer.plans.sizing import get_min_slice_rows
from assayer.plans.skew import join_null_safe
from assayer.plans.windows import SLICE_COL, OrderedGroups
from assayer.sources.files import new_scratch_path

Rule = Callable[..., tuple[Any, tuple]]

# Each pass has a fixed overhead, so small slices are processed several at a time.
_MIN_SLICES_PER_PASS = 40


@dataclass(frozen=True)
class Transitions:
    """Composable state transitions for a rule. Each is bounded in size and computed without knowing the state.

    ``of_row(*inputs)`` returns the transition for one row, and ``compose(first, second)`` combines two consecutive ones.
    ``apply(transition, state)`` returns the state the rule would reach; ``state`` is None at the start of a group.
    """

    of_row: Callable[..., Any]
    compose: Callable[[Any, Any], Any]
    apply: Callable[[Any, Any], Any]

    @classmethod
    def between(cls, states: Iterable[Hashable], rule: Rule) -> Self:
        """Build the transitions for a rule with a small set of ``states`` by evaluating it on each state."""
        start_states = (None, *states)
        return cls(
            of_row=lambda *inputs: {
                start: rule(start, *inputs)[0] for start in start_states
            },
            compose=lambda first, second: {
                start: second[intermediate] for start, intermediate in first.items()
            },
            apply=lambda transition, state: transition[state],
        )


def apply_ordered(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    rule: Rule,
    inputs: Sequence[str],
    schema: StructType | str,
    decisive_rows: (
        Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame] | None
    ) = None,
    transitions: Transitions | None = None,
) -> DataFrame:
    """Add the columns of ``schema`` by calling ``rule`` on each group's rows in order.

    ``rule(state, *inputs)`` returns the next state and a tuple of output values. The state is None for the
    first row of a group. Ties in ``order_by`` are broken by the input columns.

    With ``transitions``, a hot group of any size takes two parallel passes. ``decisive_rows(df, by, order_by)`` is
    an alternative optimization. It must keep every row that changes the state, with all its columns, and few enough
    other rows that each filtered group fits in one task.
    """
    if transitions and decisive_rows:
        raise ValueError("give either transitions or decisive_rows")
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    groups = OrderedGroups.of(df, by, [*order_by, *inputs])
    rule_executor = _RuleExecutor(
        groups.by, groups.order_by, rule, tuple(inputs), output_schema
    )
    if groups.hot_rows is None:
        return rule_executor.apply(_with_null_entry_state(groups.sliced)).select(
            *df.columns, *output_schema.names
        )

    slice_keys = [*by, SLICE_COL]
    hot_rows = groups.hot_rows.select(*dict.fromkeys([*slice_keys, *groups.order_by]))
    if transitions is not None:
        hot_rows = materialize(
            _compute_slice_transitions(hot_rows, rule_executor, transitions)
        )
        exit_states = _scan_transitions(hot_rows, rule_executor, transitions)
    elif decisive_rows is None:
        # Write in slice order so that each pass reads only the files containing its slices.
        hot_rows = materialize(hot_rows.orderBy(SLICE_COL))
        exit_states = _propagate_slice_states(hot_rows, rule_executor)
    else:
        hot_rows = materialize(hot_rows)
        exit_states = rule_executor.exit_states(
            _with_null_entry_state(
                decisive_rows(hot_rows, by, [SLICE_COL, *groups.order_by])
            )
        )
    entry_states = materialize(_attach_entry_states(hot_rows, exit_states, by))
    return rule_executor.apply(
        join_null_safe(groups.sliced, entry_states, slice_keys, "left")
    ).select(*df.columns, *output_schema.names)


@runs_on_executors
@dataclass(frozen=True)
class _RuleExecutor:
    """Applies a rule to sliced rows, starting from their ``_entry_state`` (a pickled value or null)."""

    by: tuple[str, ...]
    order_by: tuple[str, ...]
    rule: Rule
    inputs: tuple[str, ...]
    outputs: StructType

    def apply(self, df: DataFrame) -> DataFrame:
        """Append the rule's output columns, processing each slice independently."""
        sorted_df = _repartition_and_sort(df, [*self.by, SLICE_COL], self.order_by)
        return sorted_df.mapInArrow(
            self._with_outputs, StructType([*sorted_df.schema, *self.outputs])
        )

    def exit_states(self, df: DataFrame, apart: bool = False) -> DataFrame:
        """Return each slice's ``_exit_state``. State carries across the slices of a group unless ``apart`` is set."""
        partition_by = [*self.by, SLICE_COL] if apart else self.by
        order_by = [SLICE_COL, *self.order_by]
        next_slice = F.lead(SLICE_COL).over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        sorted_df = _repartition_and_sort(
            df.withColumn("_closes", ~next_slice.eqNullSafe(F.col(SLICE_COL))),
            partition_by,
            order_by,
        )
        schema = StructType(list(sorted_df.select(*self.by, SLICE_COL).schema)).add(
            "_exit_state", "binary"
        )
        return sorted_df.mapInArrow(self._closing_states, schema)

    def _with_outputs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rule, state = self.rule, None
        for batch in batches:
            results = []
            entry_states = _unpickle_entry_states(batch)
            for is_first, values in zip(
                _to_python_values(batch["_opens"]), self._input_rows(batch)
            ):
                state, result = rule(next(entry_states) if is_first else state, *values)
                results.append(result)
            for field, column in zip(
                to_arrow_schema(self.outputs), zip(*results), strict=True
            ):
                batch = batch.append_column(field, pa.array(column, field.type))
            yield batch

    def _closing_states(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            exit_states = []
            entry_states = _unpickle_entry_states(batch)
            boundary_flags = zip(
                _to_python_values(batch["_opens"]), _to_python_values(batch["_closes"])
            )
            for (is_first, is_slice_end), values in zip(
                boundary_flags, self._input_rows(batch)
            ):
                state, _ = self.rule(next(entry_states) if is_first else state, *values)
                if is_slice_end:
                    exit_states.append(pickle.dumps(state))
            slice_ends = batch.select([*self.by, SLICE_COL]).filter(batch["_closes"])
            yield slice_ends.append_column(
                "_exit_state", pa.array(exit_states, pa.binary())
            )

    def _input_rows(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        columns = [_to_python_values(batch[name]) for name in self.inputs]
        return zip(*columns) if columns else iter([()] * batch.num_rows)


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list. NumPy is much faster, but lossless only for non-null numbers and booleans."""
    is_primitive = (
        pa.types.is_integer(column.type)
        or pa.types.is_floating(column.type)
        or pa.types.is_boolean(column.type)
    )
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if is_primitive and not column.null_count
        else column.to_pylist()
    )


def _unpickle_entry_states(batch: pa.RecordBatch) -> Iterator[Any]:
    pickled = (
        batch["_entry_state"].filter(batch["_opens"]).to_numpy(zero_copy_only=False)
    )
    return (None if state is None else pickle.loads(state) for state in pickled)


def _repartition_and_sort(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Colocate and sort rows with the same ``partition_by`` key, flagging each key's first row in ``_opens``."""
    is_first = (
        F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)) == 1
    )
    boundary_columns = {
        "_opens": is_first,
        "_entry_state": F.when(is_first, F.col("_entry_state")),
    }
    return df.withColumns(boundary_columns).sortWithinPartitions(
        *partition_by, *order_by
    )


def _with_null_entry_state(df: DataFrame) -> DataFrame:
    return df.withColumn("_entry_state", F.lit(None).cast("binary"))


def _attach_entry_states(
    df: DataFrame, exit_states: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each slice of ``df`` with its ``_entry_state``: the last exit state of an earlier slice in its group."""
    window = Window.partitionBy(*by).orderBy(
        SLICE_COL, F.col("_exit_state").isNotNull()
    )
    return (
        df.select(*by, SLICE_COL)
        .distinct()
        .unionByName(exit_states, allowMissingColumns=True)
        .withColumn(
            "_entry_state", F.last("_exit_state", ignorenulls=True).over(window)
        )
        .where(F.col("_exit_state").isNull())
        .drop("_exit_state")
    )


def _compute_slice_transitions(
    df: DataFrame, rule_executor: _RuleExecutor, transitions: Transitions
) -> DataFrame:
    """Reduce each slice to one pickled ``_transition``, processing the slices in parallel."""

    def compose_row(acc: tuple | None, *inputs: Any) -> tuple[tuple, tuple]:
        row_transition = transitions.of_row(*inputs)
        return (
            transitions.compose(*acc, row_transition) if acc else row_transition,
        ), ()

    reduced = replace(rule_executor, rule=compose_row).exit_states(
        _with_null_entry_state(df), apart=True
    )
    return reduced.withColumnRenamed("_exit_state", "_transition")


def _scan_transitions(
    slices: DataFrame, rule_executor: _RuleExecutor, transitions: Transitions
) -> DataFrame:
    """Compute each slice's exit state with a prefix scan over the transitions. The slice count has a fixed bound."""

    def apply_transition(state: Any, pickled: bytes) -> tuple[Any, tuple]:
        return transitions.apply(*pickle.loads(pickled), state), ()

    return replace(
        rule_executor, order_by=(), rule=apply_transition, inputs=("_transition",)
    ).exit_states(_with_null_entry_state(slices))


def _propagate_slice_states(
    hot_rows: DataFrame, rule_executor: _RuleExecutor
) -> DataFrame:
    """Compute slice exit states sequentially. Each pass appends the states of the next few slices of all hot groups."""
    spark = hot_rows.sparkSession
    path = new_scratch_path(hot_rows.sparkSession)

    def append_and_reload(new_states: DataFrame) -> DataFrame:
        new_states.write.parquet(path, mode="append")
        return spark.read.schema(new_states.schema).parquet(path)

    last_slice, max_slice_rows = (
        hot_rows.groupBy(*rule_executor.by, SLICE_COL)
        .count()
        .agg(F.max(SLICE_COL), F.max("count"))
        .first()
    )
    stride = max(1, _MIN_SLICES_PER_PASS * get_min_slice_rows(spark) // max_slice_rows)
    exit_states = append_and_reload(
        rule_executor.exit_states(
            _with_null_entry_state(hot_rows.where(F.col(SLICE_COL) < stride))
        )
    )
    for start in range(stride, last_slice, stride):
        pass_rows = hot_rows.where(F.col(SLICE_COL).between(start, start + stride - 1))
        with_state = join_null_safe(
            pass_rows,
            _attach_entry_states(pass_rows, exit_states, rule_executor.by),
            [*rule_executor.by, SLICE_COL],
        )
        exit_states = append_and_reload(rule_executor.exit_states(with_state))
    return exit_states
