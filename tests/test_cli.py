"""Test the command-line interface."""

import pytest
from tests.support import stored
from topicmill import cli


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name in cli.find_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--result" in capsys.readouterr().out


def test_cli_options_match_job_parameters():
    def parse(*argv: str):
        return cli.build_parser().parse_args([*argv, "--data-dir", "tables"])

    assert parse("kmeans_elbow_sweep", "--ks", "2", "4").ks == [2, 4]
    assert parse("news_hashed_kmeans", "--normalize").normalize is True
    assert parse("tag_entities_in_context", "--cues", '{"by": "nr"}').cues == {
        "by": "nr"
    }
    args = parse("word_vector_means", "--rate", "0.1")
    assert (args.rate, args.merges) == (0.1, 3)
