"""An API with different endpoints and keys needs only a mapping file. Tests use a mock API."""

import pytest

from faunalake.errors import MappingError
from faunalake.jobs.mapped_ingest import MAPPINGS_DIR, crawl_mapped, ingest_mapped
from faunalake.schemas import RESPONSES, TABLE_SCHEMAS
from faunalake.sources.tables import read_table
from tests.support import assert_rows_equal
from tests.tiny_catalogue import (
    API,
    FLAT_TABLES,
    make_mock_transport,
    build_mock_responses,
)

STANDARD = (MAPPINGS_DIR / "standard_tables.json").read_text()


def apply_replacements(text: str, replacements: dict[str, str]) -> str:
    for old, new in replacements.items():
        text = text.replace(old, new)
    return text


def test_custom_mapping_populates_standard_tables(spark, tmp_path):
    shared_renames = {'"results"': '"items"', '"creature_species"': '"kinds"'}
    api_renames = shared_renames | {
        "/habitat": "/beast-home",
        '"next"': '"more"',
        '"weight"': '"mass"',
    }
    mapping_renames = shared_renames | {
        '"habitat": 3000': '"beast-home": 3000',
        ': "habitat"': ': "beast-home"',
        ': "next"': ': "more"',
        "body.weight": "body.mass",
    }
    mock_responses = {
        apply_replacements(url, api_renames): (
            status,
            apply_replacements(body, api_renames),
        )
        for url, (status, body) in build_mock_responses().items()
    }
    (mapping_path := tmp_path / "mapping.json").write_text(
        apply_replacements(STANDARD, mapping_renames)
    )

    responses = crawl_mapped(
        spark,
        API,
        mapping_path,
        transport=make_mock_transport(mock_responses),
        connections=2,
    )
    for _ in range(2):
        lake = ingest_mapped(responses, mapping_path, f"{tmp_path}/lake")
    for table, rows in FLAT_TABLES.items():
        assert lake.read(table).schema == TABLE_SCHEMAS[table]
        assert_rows_equal(lake.read(table), rows)


@pytest.mark.parametrize(
    "damage",
    [
        {"{": "["},
        {'"tables"': '"table"'},
        {"3000": "0"},
        {'"integer"': '"int"'},
        {'"endpoint": "move"': '"endpoint": "unlisted"'},
        {'"creature_info"': '"../elsewhere"'},
        {'"keep_empty": true': '"keep_empty": 1'},
        {'"rows": "stats",': ""},
        {"body.height": "body.name"},
        {"body.height": "body.types.count"},
        {"body.height": "body..height"},
        {"url_id": "url"},
    ],
)
def test_malformed_mapping_is_rejected_before_writing(
    spark, empty_dir, tmp_path, damage
):
    (mapping_path := tmp_path / "mapping.json").write_text(
        apply_replacements(STANDARD, damage)
    )
    with pytest.raises(MappingError):
        ingest_mapped(
            read_table(spark, empty_dir, RESPONSES), mapping_path, f"{tmp_path}/lake"
        )
    assert not (tmp_path / "lake").exists()
