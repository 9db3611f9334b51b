"""CLI commands run in sequence using only the state persisted by earlier commands."""

import uuid

import pyarrow.parquet as pq
import pytest

from faunalake.cli import main
from faunalake.crosscheck import load_sql
from faunalake.jobs.mapped_ingest import MAPPINGS_DIR
from faunalake.schemas import WAREHOUSE_TABLES
from faunalake.sources.tables import table_path
from tests.support import assert_matches_sql

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def database(tmp_path):
    """Return a factory for CLI options with a fresh database name and the same warehouse root."""
    return lambda: [
        "--database",
        f"test_{uuid.uuid4().hex}",
        "--warehouse-root",
        f"{tmp_path}/db",
    ]


def test_refresh_stages_run_as_separate_commands(awkward_dir, tmp_path, database):
    main(["ingest", "--replay", awkward_dir, "--lake", str(tmp_path)])
    main(
        [
            "load",
            *database(),
            *[table_path(awkward_dir, table) for table in WAREHOUSE_TABLES],
        ]
    )
    main(["load", *database(), *map(str, tmp_path.glob("data/*"))])
    main(["compact", *database()])
    main(["publish", *database(), "--full"])
    main(["answer", *database(), "--save", f"{tmp_path}/answers"])
    answers = pq.read_table(tmp_path / "answers")
    assert_matches_sql(answers, awkward_dir, load_sql("refresh_api_to_dashboard"))


def test_backfill_and_fetch_are_resumable(awkward_dir, tmp_path, database, capsys):
    main(["backfill", *database(), "--data-dir", awkward_dir, "--max-steps", "3"])
    main(["backfill", *database(), "--data-dir", awkward_dir])
    assert capsys.readouterr().out.splitlines() == ["3 steps taken", "17 steps taken"]

    outputs = []
    for _ in range(2):
        main(
            [
                "fetch",
                f"{tmp_path}/crawl",
                "--replay",
                awkward_dir,
                "--instalments",
                "2",
            ]
        )
        outputs.append(sorted(capsys.readouterr().out.splitlines()))
    assert outputs[0] == outputs[1] and any("kept" in line for line in outputs[0])


def test_queries_are_listed_and_run_by_name(awkward_dir, tmp_path, capsys):
    main(["list"])
    main(["run", "count_by_habitat", "--data-dir", awkward_dir])
    stdout = capsys.readouterr().out
    assert "Which creatures are the tallest?" in stdout and "|cave" in stdout

    main(
        [
            "run",
            "creature_history",
            "--data-dir",
            awkward_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert list(tmp_path.glob("*/_SUCCESS"))
    with pytest.raises(SystemExit, match="takes no --output"):
        main(
            [
                "run",
                "count_by_habitat",
                "--data-dir",
                awkward_dir,
                "--output",
                str(tmp_path),
            ]
        )


def test_mapped_lake_is_loaded_tested_and_modelled(awkward_dir, tmp_path, database):
    mapping_path = str(MAPPINGS_DIR / "standard_tables.json")
    main(["map", mapping_path, "--replay", awkward_dir, "--lake", str(tmp_path)])
    main(["load", *database(), *map(str, tmp_path.glob("data/*"))])
    main(["test", *database(), "--save", f"{tmp_path}/report"])
    main(["model", *database(), f"{tmp_path}/star"])
    assert pq.read_table(tmp_path / "report").num_rows == 14
    assert len(list(tmp_path.glob("star/*/*/_SUCCESS"))) == 11
