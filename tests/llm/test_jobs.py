"""The secret token in this module is fake test data."""

from unittest import mock

import pytest
from tokenizers import Tokenizer

from quaymill import cli
from quaymill.llm.jobs import JOBS
from quaymill.llm.tokens.pieces import resolve_tokenizer_path
from quaymill.llm.tokens.store import TokenStore
from tests.llm.corpus import write_tables
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-"), "--help"], JOBS)
    assert "--input-dir" in capsys.readouterr().out


def test_jobs_can_be_chained(spark, tmp_path):
    raw_dir = write_tables(tmp_path, documents=[(1, "token=q7Zk2Lm9Xv4Rt8Bn")])
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    store_args = [
        "--output-dir",
        f"{raw_dir}/tokens",
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        "50256",
    ]
    with mock.patch.object(cli, "build_session", return_value=spark):
        cli.main(
            [
                "redact-secrets",
                "--input-dir",
                raw_dir,
                "--output-dir",
                f"{raw_dir}/masked",
            ],
            JOBS,
        )
        cli.main(
            ["store-tokens", "--input-dir", f"{raw_dir}/masked", *store_args], JOBS
        )
    expected_ids = (
        Tokenizer.from_file(tokenizer_path).encode("token=[SECRET]<|endoftext|>").ids
    )
    assert collect_sorted_rows(TokenStore(spark, f"{raw_dir}/tokens").read()) == [
        (1, 0, expected_ids)
    ]
