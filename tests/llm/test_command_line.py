"""Tests for the corpus report CLI."""

import pytest

from meterline.llm.__main__ import main
from meterline.llm.queries import REPORTS, license_scan
from tests.llm.support import collect_by_id


def test_writes_named_report_to_result_path(spark, tiny_dir, output_dir):
    main(["license_scan", "--data", tiny_dir, "--result", output_dir], spark)
    assert collect_by_id(spark.read.parquet(output_dir)) == collect_by_id(
        license_scan(spark, tiny_dir)
    )


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"{name}: " in help_text for name in REPORTS)
