import pytest

from riskscreen.cli import COMMANDS, main
from riskscreen.schema import RAW_COLUMNS
from tests.support import read_json_documents, write_tables


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command_line):
        main(command_line.replace("~", str(tmp_path)).split())
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_csv_export_to_predictions(spark, tmp_path, run):
    records = [
        f"201,1,300,{20 + 5 * (n % 3) + n / 100},60,158,{70 + 12 * (n % 3)},,2"
        for n in range(60)
    ]
    (tmp_path / "export.csv").write_text("\n".join([",".join(RAW_COLUMNS), *records]))
    write_tables(spark, tmp_path, score_requests=[{"imc": 30.2}], prediction_log=[{}])
    scoring_args = "--input ~/score_requests.parquet --registry ~/registry --model screening_NaiveBayes"

    assert "Riesgo alto" in run(
        "prepare --input ~/export.csv --csv --year 2024 --output ~/prepared --strict"
    )
    training_args = '--models NaiveBayes --grids {"smoothings":[0.01]}'
    assert '{"var_smoothing":0.01}' in run(
        f"train --input ~/prepared/features --registry ~/registry {training_args}"
    )
    with pytest.raises(SystemExit, match="no version in Production"):
        run(f"score {scoring_args} --output ~/scored")
    promote_output = run("promote --registry ~/registry --year 2024")
    assert "first_version" in promote_output and "auc_roc_macro" in promote_output
    assert "v1_NaiveBayes" in run("models --registry ~/registry")
    assert "Riesgo alto" in run(f"score {scoring_args} --output ~/scored")
    assert "true" not in run(
        "retire --input ~/prediction_log.parquet --registry ~/registry --job-id today"
    )

    run(f"stream-scores {scoring_args} --output ~/streamed --available-now")
    assert spark.read.parquet(f"{tmp_path}/streamed/predictions/*/*").first().clase == 2

    run(
        "monitor --input ~/prepared/features --output ~/reports --baselines ~/baselines --update-baseline"
    )
    assert (
        read_json_documents(tmp_path / "reports")[0]["drift_imc"]["mean_baseline"]
        == 25.64
    )
    assert (
        read_json_documents(tmp_path / "baselines" / "newest")[0]["imc_mean"] == 25.295
    )
    run(
        "monitor --input ~/prepared/features --output ~/reports --baselines ~/baselines"
    )
    assert (
        read_json_documents(tmp_path / "reports")[0]["drift_imc"]["mean_baseline"]
        == 25.64
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out
