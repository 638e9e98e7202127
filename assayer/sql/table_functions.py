"""Register a stateful, sequential rule as a user-defined table function (UDTF) that SQL can call by name::

    SELECT * FROM my_rule(TABLE(purchases) PARTITION BY (user_id, product_id) ORDER BY (created_at, transaction_id))

Spark sorts the rows, spilling if needed, and streams them through the rule, so no group is collected into one value.
Each group is still processed by one task, which is much faster in batches; ``apply_ordered`` can split a skewed group
across tasks. Row-level rules receive timestamps in the worker's local time zone, so pass ``unix_micros(...)`` for
time arithmetic.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import arrow_udtf, udtf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

from assayer.operators.ordered_rules import Rule

TableRule = Callable[[Any, Row], tuple[Any, Iterable[tuple]]]
BatchRule = Callable[[Any, pa.RecordBatch], tuple[Any, Iterable[tuple]]]


def register_table_function(
    spark: SparkSession,
    name: str,
    rule: TableRule,
    schema: StructType | str,
    finish: Callable[[Any], Iterable[tuple]] | None = None,
) -> None:
    """Register ``rule`` as a session-scoped UDTF, replacing any function with the same name.

    ``rule(state, row)`` returns the next state and any number of output rows matching ``schema``. The state is None
    for a group's first row. After the group's last row, ``finish(state)`` flushes any buffered output.
    """

    class RowRuleUDTF:
        def __init__(self) -> None:
            self.state, self.has_rows = None, False

        def eval(self, row: Row) -> Iterator[tuple]:
            (self.state, outputs), self.has_rows = rule(self.state, row), True
            yield from outputs

        def terminate(self) -> Iterator[tuple]:
            # Spark also calls this for empty partitions.
            if finish and self.has_rows:
                yield from finish(self.state)

    spark.udtf.register(
        name, udtf(RowRuleUDTF, returnType=schema, useArrow=False).asDeterministic()
    )


def register_batch_function(
    spark: SparkSession,
    name: str,
    rule: BatchRule,
    schema: StructType | str,
    finish: Callable[[Any], Iterable[tuple]] | None = None,
) -> None:
    """Like ``register_table_function``, but ``rule(state, rows)`` receives the group's next rows as an Arrow batch.

    A batch has between one and ``spark.sql.execution.arrow.maxRecordsPerBatch`` rows and may end anywhere in its group.
    """
    row_type = to_arrow_type(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def to_record_batches(outputs: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        if outputs := list(outputs):
            yield pa.RecordBatch.from_struct_array(pa.array(outputs, row_type))

    class BatchRuleUDTF:
        def __init__(self) -> None:
            self.state, self.has_rows = None, False

        def eval(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            if rows.num_rows:
                (self.state, outputs), self.has_rows = rule(self.state, rows), True
                yield from to_record_batches(outputs)

        def terminate(self) -> Iterator[pa.RecordBatch]:
            if finish and self.has_rows:
                yield from to_record_batches(finish(self.state))

    spark.udtf.register(
        name, arrow_udtf(BatchRuleUDTF, returnType=schema).asDeterministic()
    )


def register_ordered_rule(
    spark: SparkSession,
    name: str,
    rule: Rule,
    input_cols: Sequence[str],
    schema: StructType | str,
) -> None:
    """Register an ``apply_ordered`` rule as a UDTF.

    The UDTF accepts any table that contains ``input_cols``. It returns all of that table's columns, such as a test's
    ``expected``, followed by the columns of ``schema``.
    """
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    class OrderedRuleUDTF:
        def __init__(self) -> None:
            self.state = None

        @staticmethod
        def analyze(table: AnalyzeArgument) -> AnalyzeResult:
            if not table.isTable or not set(input_cols) <= set(table.dataType.names):
                raise ValueError(
                    f"{name} takes a TABLE with the columns {list(input_cols)}"
                )
            return AnalyzeResult(StructType([*table.dataType, *output_schema]))

        def eval(self, table: Row) -> Iterator[tuple]:
            self.state, output_values = rule(
                self.state, *(table[column] for column in input_cols)
            )
            yield *table, *output_values

    spark.udtf.register(name, udtf(OrderedRuleUDTF, useArrow=False).asDeterministic())
