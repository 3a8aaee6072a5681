"""The command line runs the build and single jobs."""

import tempfile

from strata.__main__ import jobs, main
from tests.helpers import data_root


def test_list_and_query(spark, capsys):
    assert main(["list"], spark) == 0
    listed = capsys.readouterr().out.split()
    assert {"sales_by_country_category", "silver_cust_info", "customer_files", "product_recommendations"} <= set(listed)
    out = tempfile.mkdtemp(prefix="cli-") + "/report"
    assert main(["query", "country_distribution", "--root", data_root("sf0.001"), "--out", out], spark) == 0
    assert spark.read.parquet(out).count() == jobs()["country_distribution"](spark, data_root("sf0.001")).count()


def test_build(spark, capsys):
    out = tempfile.mkdtemp(prefix="cli-wh-")
    assert main(["build", "--root", data_root("sf0.001"), "--out", out], spark) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 15 and lines[0].startswith("bronze\t")


def test_query_keeps_an_existing_result_unless_asked(spark):
    import pytest

    out = tempfile.mkdtemp(prefix="cli-existing-")
    with pytest.raises(Exception):
        main(["query", "country_distribution", "--root", data_root("sf0.001"), "--out", out], spark)
    assert main(["query", "country_distribution", "--root", data_root("sf0.001"), "--out", out, "--overwrite"],
                spark) == 0
