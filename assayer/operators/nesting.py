"""Nest rows into sorted arrays and explode arrays back into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.times import floor_div
from assayer.plans.windows import OrderedGroups, running_count


def collect_sorted_list(element: Column, order_by: Sequence[str]) -> Column:
    """Collect a group's non-null elements into an array sorted by ``order_by``, ascending with null keys first."""
    keyed = F.when(element.isNotNull(), F.struct(*order_by, element.alias("_element")))
    return F.sort_array(F.collect_list(keyed))["_element"]


def nest_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    fields: Sequence[str],
    out: str = "rows",
    page_size: int | None = None,
) -> DataFrame:
    """Return one row per group, with its ``fields`` as a sorted array of structs in column ``out``.

    An array is a single value and must fit in one task. If a group may be too large for that, set
    ``page_size`` to split it into consecutive arrays of at most that length, numbered by ``page_no``.
    """
    if page_size is not None:
        if page_size < 1:
            raise ValueError("page_size must be positive")
        numbered = OrderedGroups.of(df, by, order_by).running(
            _rows_before=running_count(F.lit(1)).before()
        )
        df = numbered.rows.withColumn(
            "page_no", floor_div(F.col("_rows_before"), page_size) + 1
        )
        by = [*by, "page_no"]
    # Buffer fields that are also sort keys only once, and restore the requested field order after sorting.
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*dict.fromkeys([*order_by, *fields])))
    )
    elements = F.transform(
        sorted_rows, lambda row: F.struct(*(row[name].alias(name) for name in fields))
    )
    return df.groupBy(*by).agg(elements.alias(out))


def unnest_rows(
    df: DataFrame, array_col: str, position_col: str = "element_no", outer: bool = False
) -> DataFrame:
    """Explode an array into one row per element, with its fields as columns and its 1-based index in ``position_col``.

    With ``outer``, a null or empty array produces one row at position 0.
    """
    other_columns = [name for name in df.columns if name != array_col]
    explode = F.posexplode_outer if outer else F.posexplode
    position = F.coalesce(F.col("_index") + 1, F.lit(0)).cast("bigint")
    exploded = df.select(*other_columns, explode(array_col).alias("_index", "_element"))
    return exploded.select(*other_columns, position.alias(position_col), "_element.*")
