import re
from pathlib import Path

import assayer
from tests.support import assert_rows_equal


def find_readme_example(substring: str) -> str:
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    return next(
        code
        for code in re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
        if substring in code
    )


def test_suite_example_produces_documented_output(spark, capsys, monkeypatch):
    monkeypatch.setattr(assayer, "build_session", lambda master: spark)
    exec(find_readme_example("run_suite("), {})
    stdout = capsys.readouterr().out
    assert all(
        line in stdout
        for line in (
            "No id twice: passed",
            "Ids follow time: passed",
            "Stacking: failed",
        )
    )
    assert '"violations":1' in stdout


def test_sql_example_produces_documented_verdicts(spark, tmp_path):
    namespace = {"spark": spark, "assayer": assayer, "out": tmp_path}
    exec(find_readme_example("run_sql_tests("), namespace)
    verdicts_df = namespace["verdicts"].select("test_id", "isFailed", "is_error")
    assert_rows_equal(
        verdicts_df,
        [
            ("in_credit", False, False),
            ("overdrawn", True, False),
            ("misspelt", True, True),
        ],
    )
