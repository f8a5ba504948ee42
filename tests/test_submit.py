"""The clustering command: arguments, outputs and failures."""

from __future__ import annotations

import pytest

from knit.plans import submit


def test_command_writes_and_prints(spark, tmp_path, capsys):
    (tmp_path / "edges.txt").write_text("# a triangle and a tail\n1 2\r\n2\t3\n3 1\n3 4\nnot an edge\n")
    out = f"{tmp_path}/out"
    submit.main([f"{tmp_path}/edges.txt", out, "--on-malformed", "drop"])
    lines = {r.value for r in spark.read.text(f"{out}/local").collect()}
    assert lines == {"(1,1.0)", "(2,1.0)", "(3,0.33333334)", "(4,0.0)"}
    assert "RESULT: Global correlation coefficient:0.08333" in capsys.readouterr().out
    with pytest.raises(FileExistsError):
        submit.main([f"{tmp_path}/edges.txt", out, "--on-malformed", "drop"])
    with pytest.raises(Exception, match="malformed"):
        submit.main([f"{tmp_path}/edges.txt", f"{tmp_path}/other"])


def test_missing_path_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        submit.main(["only-an-input"])
    assert "usage" in capsys.readouterr().err
