"""Tests for the CLI and job output directories."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from spendlens import cli
from spendlens.jobs import get_all_jobs
from spendlens.session import DEFAULT_SPARK_CONF
from spendlens.workspace import SHARED_FOLDER_CONFIG_KEY, get_job_folder
from tests.comparison import assert_matches_reference_sql


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in get_all_jobs())


def test_cli_writes_job_specific_output(spark, awkward_dir, output_dir):
    cli.main(["validate_plan_lines", awkward_dir, str(output_dir)])
    findings_df = spark.read.parquet(str(output_dir / "validate_plan_lines/findings"))
    assert_matches_reference_sql(findings_df, "validate_plan_lines", awkward_dir)


def test_cli_passes_options_to_job_and_writes_result(spark, awkward_dir, output_dir):
    cli.main(["top_placements", awkward_dir, str(output_dir), "--count", "2"])
    result_df = spark.read.parquet(str(output_dir / "top_placements/result"))
    assert {row.rank_no for row in result_df.collect()} == {1, 2}


def test_cli_spark_conf_overrides_defaults(spark, configure, awkward_dir, output_dir):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    configure({conf_key: DEFAULT_SPARK_CONF[conf_key]})
    cli.main(
        ["plan_flights", awkward_dir, str(output_dir), "--conf", f"{conf_key}=9000"]
    )
    assert spark.conf.get(conf_key) == "9000"


def test_job_folder_defaults_to_unique_path_in_shared_folder(spark):
    folders = {get_job_folder(spark, None, "report") for _ in range(2)}
    assert len(folders) == 2 and all(
        folder.startswith(spark.conf.get(SHARED_FOLDER_CONFIG_KEY))
        for folder in folders
    )


def test_job_folder_does_not_fall_back_to_local_path_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONFIG_KEY):
        get_job_folder(cluster_session, None, "report")
