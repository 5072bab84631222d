import pytest

from affinity import cli
from affinity.queries.ingestion import unpack_raw_files


def parse_command(command):
    return vars(cli.build_parser().parse_args(command.split()))


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        parse_command(f"{job.__name__.replace('_', '-')} --help")
    assert exc_info.value.code == 0
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_to_parameter_types():
    options = parse_command(
        "filter-tuned-core --source a --output b --k-values 3 4 --rounds none --trial-share 0.5"
    )
    assert (
        options["k_values"],
        options["rounds"],
        options["trial_share"],
        options["seed"],
    ) == ([3, 4], None, 0.5, 42)
    assert (
        parse_command("rank-for-user --vertices a --edges b --output c --no-fall-back")[
            "fall_back"
        ]
        is False
    )
    with pytest.raises(SystemExit):
        parse_command("build-graph --ratings a --output b --fold validation")


@pytest.mark.parametrize("loader", ["load-ratings", "load-reviews"])
def test_commands_chain_end_to_end(spark, folders, tmp_path, capsys, loader):
    commands = [
        f"{loader} --raw {unpack_raw_files(spark, folders['small'])} --output @/cleaned",
        "filter-core --source @/cleaned --output @/core --rounds 2",
        "extend-dictionary --reviews @/core --dictionary @/dictionary --delivery first",
        "encode-ratings --source @/core --output @/encoded",
        "split-ratings --source @/encoded --output @/split --method fraction",
        "extend-graph --ratings @/split/train --graph @/growing --delivery first",
        "build-graph --ratings @/split/train --output @/graph",
        "rank-for-user --vertices @/graph/train/vertices --edges @/graph/train/edges --output @/ranking --rounds 3",
        "evaluate-pagerank --train @/split/train --test @/split/test --rounds 4 --save @/metrics",
    ]
    for command in commands:
        cli.main(command.replace("@", str(tmp_path)).split())
    assert "precision_at_5" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "metrics")).first().recall_at_5 > 0
