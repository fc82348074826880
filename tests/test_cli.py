import json
from dataclasses import asdict, replace

import pytest

from holdfast.cli import main
from holdfast.sources.outputs import Output
from holdfast.tasks import QA, STRESS
from tests.support import rows, write_files


def test_experiment_runs_from_csv_without_ids_using_custom_task_names(spark, tmp_path):
    files = {
        "trials.csv": "question,context,final_decision\n"
        + "".join(f'q{n},"a\nb",yes\n' for n in range(40)),
        "posts.csv": ",subreddit,text,label,score.1\n"
        + "".join(f"{n},board,p{n},{n % 2},x\n" for n in range(20)),
        "tasks.json": json.dumps(
            [asdict(replace(QA, name="trials")), asdict(replace(STRESS, name="posts"))]
        ),
    }
    root = write_files(tmp_path, files)

    def run_cli(command):
        main(
            ["--tasks", f"{root}/tasks.json", *command.replace("~", root).split()],
            spark,
        )

    def read_output(output, name=""):
        return spark.read.parquet(
            f"{Output(spark, f'{root}/{output}').current()}/{name}"
        )

    run_cli("split ~/splits trials=~/trials.csv posts=~/posts.csv")
    run_cli("tag ~/splits ~/tagged trials posts")
    run_cli("mix ~/tagged ~/variants --base posts --earlier trials --percent 50")
    run_cli("corpus ~/variants ~/corpus posts-replay50 --strict")
    texts = [
        text
        for _, text in rows(
            read_output("corpus", "corpus").where("split = 'train'"), "row_no", "text"
        )
    ]
    assert [text.split()[-1] for text in texts] == ["Stress"] * 13 + ["Yes"] * 13

    test_csv = "~/tagged/v00001/trials/test.csv"
    model_args = "--loader tests.fake_models:parrot --checkpoints trials=A posts=B"
    run_cli(
        f"evaluate {test_csv} ~/results 0101 {model_args} --task trials --parents posts=trials"
    )
    run_cli(f"score {test_csv} ~/results ~/scores --task trials --parents posts=trials")
    for scores in (read_output("results/0101/scores"), read_output("scores", "scores")):
        assert rows(scores, "run", "n_gold", "accuracy", "retention") == [
            ("posts", 10, 0, 0),
            ("trials", 10, 1, None),
        ]


def test_query_result_is_printed_and_published(spark, sample_dir, output, capsys):
    main(["query", "split_shares", sample_dir, "--output", output], spark)
    assert "n_total" in capsys.readouterr().out
    assert spark.read.parquet(Output(spark, output).current()).count() == 6


def test_invalid_input_is_reported_without_traceback(spark, tmp_path, output, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "mix",
                write_files(tmp_path, {"stress/train.csv": "text\npost\n"}),
                output,
            ],
            spark,
        )
    assert "missing column(s) subreddit, label" in capsys.readouterr().err
