import datetime as dt

import pytest

from quaymill import cli
from quaymill.sources.tables import Table
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "--input-dir" in capsys.readouterr().out


def test_publish_posts_from_csv(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    (tmp_path / "topics.csv").write_text(
        "Row,Category,Topic,Updated Date,Blog link\n2,Home,Tea,,\n3,Home,Jam,,\n"
    )
    dir_args = ["--input-dir", str(tmp_path), "--output-dir", str(tmp_path)]
    writer_args = [
        "--writer",
        "quaymill.operators.content.publishing:placeholder_writer",
    ]
    cli.main(
        [
            "--show",
            "5",
            "publish-posts",
            *dir_args,
            *writer_args,
            "--format=csv",
            "--run-date=2025-03-04",
            "--budget=1",
        ]
    )
    assert "04/03/2025" in capsys.readouterr().out
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/documents").read(), "title"
    ) == [("Tea",)]
