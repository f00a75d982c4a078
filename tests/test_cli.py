"""The command-line entry runs named stages and resumes a run by id."""

from __future__ import annotations

import os
import re
import uuid

from layercake.__main__ import main


def test_cli_runs_stages_and_resumes(spark, scratch, sf0001, capsys):
    root = os.path.join(scratch, f"cli-{uuid.uuid4().hex}")
    main(["cart", "--data", sf0001, "--root", root, "--stage", "cust", "--stage", "cart"])
    first = capsys.readouterr().out
    run_id = re.search(r"run_id=(\w+)", first).group(1)
    assert "bronze_layer.customer_details_raw" in first and "gold_layer" not in first
    main(["cart", "--data", sf0001, "--root", root, "--run-id", run_id])
    second = capsys.readouterr().out
    assert f"run_id={run_id}" in second and "gold_layer.state_sales_summary" in second
    bronze = os.listdir(os.path.join(root, "bronze_layer.db", "customer_details_raw"))
    assert len(bronze) == 1
