from assayer.llm.cli import main
from assayer.llm.warc import WarcArchive
from assayer.sources.results import read_result
from tests.support import read_rows


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert len(descriptions) == 13 and all(
        description.endswith(".") for description in descriptions.values()
    )


def test_run_writes_result_table_and_output_files(spark, data_root, tmp_path):
    assert (
        main(
            ["run", "archive_pages", str(data_root / "sf0.001"), "--out", str(tmp_path)]
        )
        == 0
    )
    page_count = len(read_rows(data_root / "sf0.001", "pages"))
    assert read_result(spark, tmp_path / "results/archive_pages").count() == page_count
    assert WarcArchive(spark, f"{tmp_path}/warc").read().count() == page_count
