"""Row predicates shared across jobs."""

import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check that all of the columns are non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def any_of(*conditions: Column) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def has_pay_status(status: str) -> Column:
    """Check that ``pay_status`` equals ``status``, ignoring ASCII case but not whitespace; false for null."""
    return is_true(F.col("pay_status").rlike(rf"(?i)\A{re.escape(status)}\z"))
