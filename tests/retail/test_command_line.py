"""Tests that the CLI lists retail jobs and runs them by name."""

from tests.support.compare import assert_matches_sql
from tierworks.retail import marts_sql
from tierworks.retail.__main__ import main


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert (
        "marts.product_dimension: Build the product dimension"
        in capsys.readouterr().out
    )


def test_run_writes_result_to_output_path(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "products")
    main(["run", "marts.product_dimension", sample_dir, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), marts_sql.PRODUCT_DIMENSION, sample_dir
    )
