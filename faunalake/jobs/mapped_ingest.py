"""Mapping-driven ingestion for any paginated JSON API (see `sources.mapping`).

`mappings/standard_tables.json` populates the five warehouse tables. For an API with different
paths and keys, copy that file and edit them.
"""

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, lit, split_part

from faunalake.functions.addresses import id_from_url
from faunalake.functions.json_values import parse_permissive
from faunalake.operators.frames import last_per_key, union_with_label, with_columns_once
from faunalake.schemas import RESPONSES
from faunalake.scratch import materialize, new_scratch_path, short_lived_stages
from faunalake.session import run_concurrently
from faunalake.sources.api import REQUEST_KEY
from faunalake.sources.documents import FETCH_ORDER, is_successful
from faunalake.sources.lake import Lake
from faunalake.sources.live import LiveApi, build_seed_requests
from faunalake.sources.mapping import MappedTable, read_mapping
from faunalake.sources.tables import read_table

MAPPINGS_DIR = Path(__file__).parent / "mappings"


def crawl_mapped(
    spark: SparkSession, base_url: str, mapping_file: str | Path, **options
) -> DataFrame:
    """Fetch every URL listed by the mapped endpoints. `options` are passed to `LiveApi`."""
    mapping = read_mapping(mapping_file)
    key_paths = mapping.listing
    seeds = build_seed_requests(spark, base_url, mapping.limits)
    api = LiveApi(seeds, next_path=".".join(key_paths["next"]), **options)
    entry = F.explode(
        _at(parse_permissive("body", mapping.page), key_paths["entries"])
    ).alias("entry")
    entries = (
        api.listing_pages()
        .filter(is_successful())
        .select("crawl_date", "resource", entry)
        .withColumns(
            {field: _at(col("entry"), key_paths[field]) for field in ("name", "url")}
        )
        .drop("entry")
        .dropna(subset="url")
    )
    return api.fetch(last_per_key(entries, REQUEST_KEY, ["name", "resource"]))


@short_lived_stages()
def ingest_mapped(
    responses: DataFrame, mapping_file: str | Path, lake_root: str
) -> Lake:
    """Overwrite the mapped lake tables with rows extracted from each URL's document.

    A URL's document is its latest response with status 200 and a JSON object body. Missing or
    wrongly typed values are read as null. A malformed mapping is rejected before any write.
    """
    mapping = read_mapping(mapping_file)
    lake = Lake(responses.sparkSession, lake_root)
    url_endpoint = split_part("url", lit("/"), lit(mapping.endpoint_position + 1))

    def materialize_documents(endpoint: str) -> DataFrame:
        successful = responses.filter(is_successful() & (url_endpoint == endpoint))
        parsed = parse_permissive("body", mapping.documents[endpoint])
        decoded = with_columns_once(successful, {"document": parsed}).dropna(
            subset="document"
        )
        projected = decoded.select("url", "name", *FETCH_ORDER, "document")
        return materialize(last_per_key(projected, ["url"], FETCH_ORDER))

    documents = run_concurrently(lake.spark, materialize_documents, mapping.documents)
    tables = mapping.tables.items()
    lake.replace(
        {
            name: _extract_table_rows(documents[table.endpoint], table)
            for name, table in tables
        }
    )
    return lake


def ingest_by_mapping(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest and return type slots, move links and traits, which are defined only in a mapping."""
    mapping_file = MAPPINGS_DIR / "slots_links_traits.json"
    responses = read_table(spark, data_dir, RESPONSES)
    lake = ingest_mapped(
        responses, mapping_file, output or new_scratch_path(spark, "lake")
    )
    tables = read_mapping(mapping_file).tables
    return union_with_label("table_name", {name: lake.read(name) for name in tables})


def _extract_table_rows(documents: DataFrame, table: MappedTable) -> DataFrame:
    path_roots = {
        "body": col("document"),
        "item": col("item"),
        "url": col("url"),
        "url_id": id_from_url(col("url")),
        "listed_name": col("name"),
    }
    if table.rows:
        explode = explode_outer if table.keep_empty else F.explode
        documents = documents.withColumn(
            "item", explode(_at(path_roots["body"], table.rows))
        )
    return documents.select(
        *[
            (
                _at(path_roots[path[0]], path[1:]) if path else lit(None).cast(dtype)
            ).alias(name)
            for name, dtype, path in table.columns
        ]
    )


def _at(column: Column, keys: list[str]) -> Column:
    return reduce(lambda parent, key: parent.getField(key), keys, column)
