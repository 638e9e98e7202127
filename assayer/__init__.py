"""Data quality checks, transform tests and table health guards for Apache Spark.

This package exports the general-purpose operators, which accept any DataFrame. ``assayer.jobs`` applies them
to the subscription tables.
"""

from assayer.operators.cases import (
    check_transform,
    compare_expected,
    run_cases,
    summarize_comparisons,
)
from assayer.operators.checks import (
    check_array_sorted,
    check_dependency,
    check_distinct_parity,
    check_min_rows,
    check_rank_agreement,
    check_unique,
    rank_mismatches,
)
from assayer.operators.guarded_writes import GuardError, write_guarded
from assayer.operators.health import (
    guard_row_count,
    monitor_volume,
    require_rows,
    row_counts,
)
from assayer.operators.installed_functions import check_installed_function
from assayer.operators.nesting import nest_rows, unnest_rows
from assayer.operators.ordered_rules import Transitions, apply_ordered
from assayer.operators.release import release_if_passing
from assayer.operators.report_parts import report_parts, write_report_text
from assayer.operators.reports import report_json, verdict_lines
from assayer.operators.stacking import Stacking, fill_expiry, stack_expiry
from assayer.operators.suites import run_suite
from assayer.operators.time_windows import TimeWindows, closed_window_volume
from assayer.operators.waiting import compare_latenesses, compare_timeouts
from assayer.session import build_session
from assayer.sources.catalog import name_result, write_results
from assayer.sources.files import scratch_scope
from assayer.sources.results import ResultTable, read_result
from assayer.sql.rewrites import compare_sql_texts
from assayer.sql.table_functions import (
    register_batch_function,
    register_ordered_rule,
    register_table_function,
)
from assayer.sql.templates import run_sql_tests
from assayer.streaming.late_rows import LateRows
from assayer.streaming.load_monitor import LoadTables, monitor_loads
from assayer.streaming.loads import forward_healthy_loads
from assayer.streaming.volume import monitor_windows

__version__ = "0.1.0"

__all__ = [
    "GuardError",
    "LateRows",
    "LoadTables",
    "ResultTable",
    "Stacking",
    "TimeWindows",
    "Transitions",
    "apply_ordered",
    "build_session",
    "check_array_sorted",
    "check_dependency",
    "check_distinct_parity",
    "check_installed_function",
    "check_min_rows",
    "check_rank_agreement",
    "check_transform",
    "check_unique",
    "closed_window_volume",
    "compare_expected",
    "compare_latenesses",
    "compare_sql_texts",
    "compare_timeouts",
    "fill_expiry",
    "forward_healthy_loads",
    "guard_row_count",
    "monitor_loads",
    "monitor_volume",
    "monitor_windows",
    "name_result",
    "nest_rows",
    "rank_mismatches",
    "read_result",
    "register_batch_function",
    "register_ordered_rule",
    "register_table_function",
    "release_if_passing",
    "report_json",
    "report_parts",
    "require_rows",
    "row_counts",
    "run_cases",
    "run_sql_tests",
    "run_suite",
    "scratch_scope",
    "stack_expiry",
    "summarize_comparisons",
    "unnest_rows",
    "verdict_lines",
    "write_guarded",
    "write_report_text",
    "write_results",
]
