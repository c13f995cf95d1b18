import os

from rillflow.__main__ import main


def test_cli_runs_a_job_into_a_new_folder(spark, odd, tmp_path):
    out = os.path.join(str(tmp_path), "clicks")
    main(["plans.ads:ad_click_count", odd, "--out", out])
    got = spark.read.parquet(out)
    assert got.columns == ["province", "ad_id", "clicks"] and got.count() > 0
