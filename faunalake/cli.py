"""The command line: `python -m faunalake COMMAND --help` explains each command."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from faunalake.catalog import find_queries
from faunalake.jobs.archive import summarize_archive, import_dump
from faunalake.jobs.backfill import backfill
from faunalake.jobs.compaction import compact
from faunalake.jobs.crawl import ResumableCrawl, crawl_to_archive
from faunalake.jobs.data_tests import check_views
from faunalake.jobs.ingest import ingest, summarize_quarantine
from faunalake.jobs.load import load
from faunalake.jobs.mapped_ingest import crawl_mapped, ingest_mapped
from faunalake.jobs.publish import publish
from faunalake.jobs.refresh import refresh
from faunalake.jobs.star_schema import StarSchema
from faunalake.plans.dashboard import build_dashboard_answers
from faunalake.plans.staging import VIEWS
from faunalake.schemas import RESPONSES, WAREHOUSE_TABLES
from faunalake.session import build_session
from faunalake.sources.api import Api, RetryPolicy
from faunalake.sources.live import LiveApi, build_seed_requests
from faunalake.sources.replay import ReplayedApi
from faunalake.sources.tables import read_table
from faunalake.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one."""
    options = _build_parser().parse_args(arguments)
    if options.action is _list:
        _list()
        return
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("faunalake").setLevel(logging.INFO)
    result = options.action(SparkSession.getActiveSession() or build_session(), options)
    if result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _list() -> None:
    """List the queries that `run` knows."""
    for name, query in sorted(find_queries().items()):
        print(f"{name}\n    {_get_docstring_summary(query)}")


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one query on a data folder."""
    query = find_queries()[options.query]
    if options.output is None:
        return query(spark, options.data_dir)
    if "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.query} keeps no tables of its own, so it takes no --output"
        )
    return query(spark, options.data_dir, output=options.output)


def _crawl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Crawl the API into the archive tables of a data folder."""
    responses = crawl_to_archive(_create_api(spark, options), options.data_dir)
    return responses.groupBy("resource", "status").count().orderBy("resource", "status")


def _fetch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fetch the listed documents that a folder lacks. Run it again to resume after a stop."""
    crawl = ResumableCrawl(spark, options.folder)
    crawl.run(_create_api(spark, options), options.instalments)
    return crawl.outcomes().groupBy("outcome").count()


def _import(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Import JSON-lines dumps of responses into the archive of a data folder."""
    import_dump(spark, options.dump, options.data_dir)
    return summarize_archive(spark, options.data_dir)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Crawl the API, replace the five tables in the lake and show what was lost."""
    return summarize_quarantine(
        ingest(spark, _create_api(spark, options), options.lake, options.strict)
    )


def _map(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the lake tables that a mapping file declares, from any paged JSON service."""
    if options.replay:
        responses = read_table(spark, options.replay, RESPONSES)
    else:
        responses = crawl_mapped(
            spark, options.api, options.mapping, **_get_live_api_options(options)
        )
    ingest_mapped(responses, options.mapping, options.lake)


def _test(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Test the full staging views and store the rows that fail."""
    return check_views(_create_warehouse(spark, options), strict=options.strict)


def _model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build or update a star schema of the warehouse in a folder."""
    warehouse = _create_warehouse(spark, options)
    tables = {table: warehouse.read(table) for table in WAREHOUSE_TABLES}
    StarSchema(spark, options.folder).build(tables)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append Parquet objects to the warehouse tables named after them."""
    load(options.objects, _create_warehouse(spark, options))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the six staging views, by default as previews of 100 rows."""
    publish(_create_warehouse(spark, options), preview=not options.full)


def _answer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer the six dashboard questions from the warehouse."""
    warehouse = _create_warehouse(spark, options)
    tables = {table: warehouse.read(table) for table in WAREHOUSE_TABLES}
    return build_dashboard_answers(lambda view: VIEWS[view].unordered(tables))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest, load, publish and answer in one go."""
    return refresh(
        _create_api(spark, options),
        options.lake,
        _create_warehouse(spark, options),
        options.strict,
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append each archived crawl that the warehouse does not have yet."""
    responses = read_table(spark, options.data_dir, RESPONSES)
    print(
        backfill(responses, _create_warehouse(spark, options), options.max_steps),
        "steps taken",
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rewrite the warehouse tables without the copies that repeated loads left."""
    return compact(_create_warehouse(spark, options))


def _create_api(spark: SparkSession, options: argparse.Namespace) -> Api:
    if options.replay:
        return ReplayedApi.of_newest_crawl(spark, options.replay)
    return LiveApi(
        build_seed_requests(spark, options.api), **_get_live_api_options(options)
    )


def _get_live_api_options(options: argparse.Namespace) -> dict:
    policy = RetryPolicy(options.timeout, options.retries)
    return {"policy": policy, "connections": options.connections}


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.database, options.warehouse_root)


def _get_docstring_summary(function) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    data, api, lake, warehouse, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument(
        "--data-dir", required=True, help="folder of <table>.parquet tables"
    )
    origin = api.add_mutually_exclusive_group(required=True)
    origin.add_argument("--api", metavar="URL", help="base url of the live service")
    origin.add_argument(
        "--replay", metavar="DATA_DIR", help="replay the newest archived crawl"
    )
    api.add_argument(
        "--timeout", type=float, default=RetryPolicy.timeout_seconds, help="seconds"
    )
    api.add_argument("--retries", type=int, default=RetryPolicy.retries)
    api.add_argument("--connections", type=int, default=LiveApi.connections)
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument(
        "--strict", action="store_true", help="fail instead of setting losses aside"
    )
    warehouse.add_argument("--database", required=True)
    warehouse.add_argument("--warehouse-root", help="folder for the database's tables")
    result.add_argument(
        "--save", metavar="FOLDER", help="write the whole result there as Parquet"
    )

    parser = argparse.ArgumentParser(prog="faunalake")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = _get_docstring_summary(action)
        added = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        added.set_defaults(action=action)
        return added

    command(_crawl, api, data, result)
    fetch = command(_fetch, api, result)
    fetch.add_argument(
        "folder", help="where this crawl keeps its documents and progress"
    )
    fetch.add_argument(
        "--instalments", type=int, default=10, help="parts stored one by one"
    )
    command(_import, data, result).add_argument(
        "dump", help="folder of JSON-lines files"
    )
    command(_ingest, api, lake, result)
    mapped = command(_map, api)
    mapped.add_argument(
        "mapping", help="JSON file of endpoints, keys, tables and columns"
    )
    mapped.add_argument("--lake", required=True, help="root folder of the lake")
    tested = command(_test, warehouse, result)
    tested.add_argument(
        "--strict", action="store_true", help="end with an error if a test fails"
    )
    command(_model, warehouse).add_argument(
        "folder", help="where the star schema keeps its tables"
    )
    command(_load, warehouse).add_argument(
        "objects", nargs="+", help="paths of Parquet objects"
    )
    command(_publish, warehouse).add_argument(
        "--full", action="store_true", help="no row limit"
    )
    command(_answer, warehouse, result)
    command(_refresh, api, lake, warehouse, result)
    command(_backfill, data, warehouse).add_argument("--max-steps", type=int)
    command(_compact, warehouse, result)
    command(_list)
    run = command(_run, data, result)
    run.add_argument("query", choices=find_queries(), metavar="QUERY")
    run.add_argument(
        "--output", help="folder for the query's own tables; reuse it to resume"
    )
    return parser
