from collections import defaultdict

from ledgersift.cli import main
from ledgersift.plans.workspace import Workspace
from ledgersift.queries import ingestion_sql
from tests.support import read_records, run_sql


def write_exports(tables_dir, output_dir):
    """Reconstruct CSV files from the sample csv_lines table."""
    files = defaultdict(dict)
    for line in read_records(tables_dir, "csv_lines"):
        files[line["file_name"]][line["line_no"]] = line["line_text"]
    output_dir.mkdir()
    for name, lines in files.items():
        (output_dir / name).write_bytes(
            "\n".join(lines.get(no) or "" for no in range(1, max(lines) + 1)).encode()
        )
    return str(output_dir)


def test_cli_end_to_end_from_csv_to_scores(spark, tiny_dir, tmp_path, capsys, caplog):
    exports = write_exports(tiny_dir, tmp_path / "exports")
    workspace = str(tmp_path / "workspace")
    main(["ingest", workspace, "--csv", exports])
    main(
        [
            "train",
            workspace,
            "--strategies",
            "none",
            "--kernels",
            "rbf",
            "--c",
            "10",
            "--gamma",
            "0.01",
        ]
    )
    (bundle,) = Workspace(spark, workspace).bundles.tables().load_all()
    assert (bundle.name, bundle.classifier.kernel.gamma) == ("none_rbf", 0.01)

    capsys.readouterr()
    main(["report", workspace])
    assert "NONE" in capsys.readouterr().out
    assert "No training set is stored for the strategy smote" in caplog.messages

    main(["score", workspace, "--csv", exports, "--output", str(tmp_path / "out")])
    scores = spark.read.parquet(str(tmp_path / "out" / "scores"))
    assert scores.count() == run_sql(ingestion_sql.ACCEPTED_LINES, tiny_dir).num_rows
