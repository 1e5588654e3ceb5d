"""The command line runs the batch jobs on a data folder."""

from __future__ import annotations

import os

from merchlens.__main__ import main


def test_report_and_profile_commands(spark, data_root, scratch, capsys):
    data_dir = os.path.join(data_root, "sf0.001")
    assert main(["report", data_dir, os.path.join(scratch, "report")]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 12 and lines[0].startswith("question_1\t")
    assert main(["profile", data_dir, os.path.join(scratch, "profile")]) == 0
    table = spark.read.option("header", True).csv(os.path.join(scratch, "profile", "raw_tables"))
    assert {"purchases", "merchants", "keys"} == {r["table"] for r in table.collect()}
    assert spark.range(1).count() == 1


def test_quarantine_and_load_commands(spark, data_root, scratch, capsys):
    data_dir = os.path.join(data_root, "sf0.001")
    assert main(["quarantine", data_dir, os.path.join(scratch, "checked")]) == 0
    reasons = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(reasons) <= {"null_merchant", "bad_date", "null_amount", "bad_installments"}
    assert os.path.isdir(os.path.join(scratch, "checked", "clean"))
    history = os.path.join(scratch, "history")
    assert main(["load", data_dir, history]) == 0
    first = capsys.readouterr().out
    assert main(["load", data_dir, history]) == 0
    assert capsys.readouterr().out == first
