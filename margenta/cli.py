"""Monthly profit-and-loss ledgers on Spark, from encrypted exports to cost ratios."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from margenta.catalog import discover_queries
from margenta.jobs.delivery import deliver
from margenta.jobs.encryption import decrypt_files, rotate_key, encrypt_files
from margenta.jobs.etl import open_stage, resume_load, run_etl
from margenta.jobs.extraction import extract_folder, transcode
from margenta.jobs.reclaim import reclaim_storage
from margenta.jobs.replay import replay_rejected
from margenta.jobs.reporting import refresh_model
from margenta.jobs.staging import build_stage
from margenta.jobs.upkeep import deduplicate_table, reload_cost_year, reload_sales_year
from margenta.operators.fernet import generate_key, resolve_key
from margenta.operators.filters import parse_filter
from margenta.operators.ledger_query import query_ledger
from margenta.quality.ledger import validate_run
from margenta.schema import COSTS_TABLE, MONTHS, SALES_TABLE
from margenta.session import get_session
from margenta.sources.downloads import URLS_VARIABLE, load_delivery_urls, download
from margenta.sources.exports import CSV_FILES
from margenta.sources.files import list_files
from margenta.sources.serving import ServingStore
from margenta.streaming.deliveries import ingest_archives, ingest_exports

Arguments = argparse.Namespace


def _read_staged_ledger(args: Arguments) -> DataFrame:
    return open_stage(get_session(), args.staging).ledger().drop("file_id")


def _open_serving_store(args: Arguments) -> ServingStore:
    return ServingStore(get_session(), args.serving)


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output, compression="zstd")
    else:
        result.show(truncate=False)


def _run(args: Arguments) -> None:
    """Run the full batch job: extract, stage and load."""
    paths = (args.source, args.staging, args.serving)
    run_etl(get_session(), *paths, force=args.force, overwrite=args.overwrite)


def _resume(args: Arguments) -> None:
    """Resume an interrupted load, applying it exactly once to the cost and sales tables."""
    resume_load(_open_serving_store(args))


def _fetch(args: Arguments) -> None:
    """Download deliveries and report each result; fail at the end if any download failed."""
    spark = get_session()
    urls_df = (
        spark.read.text(args.urls).toDF("url")
        if args.urls
        else load_delivery_urls(spark)
    )
    report = download(urls_df.selectExpr("nullif(trim(url), '') AS url"), args.target)
    _write_or_show(report.orderBy(report["error"].isNull()), args)
    if failure_count := report.filter("error IS NOT NULL").count():
        raise ValueError(f"{failure_count} of {report.count()} downloads failed")


def _deliver(args: Arguments) -> None:
    """Export the staged ledger as encrypted deliveries and verify them by staging them again."""
    deliver(
        _read_staged_ledger(args), args.target, args.proof, deliveries=args.deliveries
    )


def _extract(args: Arguments) -> DataFrame:
    """Decrypt and unpack a folder of encrypted archives."""
    return extract_folder(get_session(), args.source, args.target)


def _transcode(args: Arguments) -> DataFrame:
    """Convert every Latin-1 file in a folder to UTF-8."""
    return transcode(list_files(get_session(), args.source), args.target)


def _stage(args: Arguments) -> None:
    """Stage unencrypted CSV exports for a later run to load."""
    build_stage(
        open_stage(get_session(), args.staging), args.source, CSV_FILES, args.force
    )


def _ingest(args: Arguments) -> None:
    """Incrementally stage deliveries that previous runs of this command have not processed."""
    if args.sealed:
        query = ingest_archives(
            get_session(), args.source, args.staging, every=args.every
        )
    else:
        query = ingest_exports(
            get_session(), args.source, args.staging, CSV_FILES, args.every
        )
    query.awaitTermination()


def _replay(args: Arguments) -> DataFrame:
    """Stage the rejected records whose only error is a locale-formatted amount."""
    return (
        replay_rejected(open_stage(get_session(), args.staging))
        .groupBy("status")
        .count()
    )


def _compact(args: Arguments) -> None:
    """Compact the small files that incremental ingestion has left in the staging area."""
    open_stage(get_session(), args.staging).compact()


def _validate(args: Arguments) -> DataFrame:
    """Show the validation report for the staged ledger."""
    return validate_run(_read_staged_ledger(args))


def _report(args: Arguments) -> DataFrame:
    """Filter, group and aggregate the staged ledger."""
    filters = [parse_filter(*condition) for condition in args.where]
    return query_ledger(
        _read_staged_ledger(args),
        filters,
        args.by,
        months=args.months,
        quarters=args.quarters,
        annual=args.annual,
        long=args.long,
        sort=True,
    )


def _dedupe(args: Arguments) -> None:
    """Deduplicate a long-format serving table, keeping the last loaded row for each key."""
    deduplicate_table(_open_serving_store(args).table(args.table))


def _reload_year(args: Arguments) -> None:
    """Replace one fiscal year of the long-format cost and sales tables with staged data."""
    ledger = _read_staged_ledger(args)
    with _open_serving_store(args).all_at_once() as store:
        reload_cost_year(store.table(COSTS_TABLE), ledger, args.year)
        reload_sales_year(store.table(SALES_TABLE), ledger, args.year)


def _refresh_model(args: Arguments) -> DataFrame:
    """Rebuild the dashboard's calendar and fact tables from the serving store."""
    costs, sales = (
        _open_serving_store(args).table(name).read()
        for name in (COSTS_TABLE, SALES_TABLE)
    )
    return refresh_model(costs, sales, args.target)


def _create_views(args: Arguments) -> None:
    """Create and maintain views of the serving tables in a catalog database for reporting tools."""
    _open_serving_store(args).expose(args.database)


def _sql(args: Arguments) -> DataFrame:
    """Run a SQL statement against the serving tables."""
    return _open_serving_store(args).sql(args.statement)


def _list_tables(args: Arguments) -> DataFrame:
    """List the serving tables with their row counts."""
    return _open_serving_store(args).inventory()


def _drop(args: Arguments) -> None:
    """Drop a serving table and print the data folders that can now be deleted."""
    store = _open_serving_store(args)
    store.drop(args.table)
    print(*store.table(args.table).unused_folders(), sep="\n")


def _reclaim(args: Arguments) -> None:
    """Compact the files written by loads and print the data folders that can now be deleted."""
    print(*reclaim_storage(_open_serving_store(args)).left, sep="\n")


def _query(args: Arguments) -> DataFrame:
    """Run a named query on a folder of input tables."""
    query = discover_queries().get(args.name)
    if query is None:
        raise ValueError(
            f"there is no query {args.name!r}; the command 'queries' lists them"
        )
    return query(get_session(), args.data_dir)


def _queries(_: Arguments) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _encrypt(args: Arguments) -> DataFrame:
    """Encrypt every file in a folder."""
    key = resolve_key()
    return encrypt_files(list_files(get_session(), args.source), args.target, key)


def _decrypt(args: Arguments) -> DataFrame:
    """Decrypt every file in a folder."""
    key = resolve_key()
    files = list_files(get_session(), args.source)
    return decrypt_files(
        files.withColumnRenamed("file_id", "archive_id"), args.target, key
    )


def _rotate_key(args: Arguments) -> DataFrame:
    """Re-encrypt every encrypted file in a folder with the key in FERNET_NEW_KEY."""
    files = list_files(get_session(), args.source)
    return rotate_key(files.withColumnRenamed("file_id", "archive_id"), args.target)


def _generate_key(_: Arguments) -> None:
    """Print a new encryption key."""
    print(generate_key())


_BOOLEAN_FLAG_OPTIONS = {"action": argparse.BooleanOptionalAction, "default": True}

_ARGUMENTS = {
    "source": {"help": "folder to read"},
    "target": {"help": "folder to write to"},
    "staging": {"help": "folder of the stage and its quarantines"},
    "serving": {"help": "folder of the serving store"},
    "proof": {"help": "new folder for the stage that is built from the deliveries"},
    "urls": {
        "nargs": "?",
        "help": f"text file with one URL per line; by default ${URLS_VARIABLE}",
    },
    "year": {"type": int},
    "--deliveries": {
        "type": int,
        "help": "how many files to write; by default one per task",
    },
    "--force": {
        "action": "store_true",
        "help": "stage again although the stage is whole",
    },
    "--overwrite": {
        "action": "store_true",
        "help": "replace the served rows instead of adding",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "--sealed": {
        "action": "store_true",
        "help": "the deliveries are sealed archives, not CSV",
    },
    "--every": {
        "help": "keep running and look for new files at this interval, as in '5 minutes'"
    },
    "--where": {
        "action": "append",
        "default": [],
        "nargs": 3,
        "metavar": ("NAME", "OP", "VALUE"),
    },
    "--by": {"nargs": "+", "metavar": "NAME"},
    "--months": {"nargs": "+", "default": MONTHS, "metavar": "MONTH"},
    "--quarters": _BOOLEAN_FLAG_OPTIONS,
    "--annual": _BOOLEAN_FLAG_OPTIONS,
    "--long": {
        "action": "store_true",
        "help": "one row per amount instead of one column",
    },
}

_COMMANDS: dict[str, tuple[Callable, str]] = {
    "run": (_run, "source staging serving --force --overwrite"),
    "resume": (_resume, "serving"),
    "fetch": (_fetch, "urls target --output"),
    "deliver": (_deliver, "staging target proof --deliveries"),
    "extract": (_extract, "source target --output"),
    "transcode": (_transcode, "source target --output"),
    "stage": (_stage, "source staging --force"),
    "ingest": (_ingest, "source staging --sealed --every"),
    "replay": (_replay, "staging --output"),
    "compact": (_compact, "staging"),
    "validate": (_validate, "staging --output"),
    "report": (
        _report,
        "staging --where --by --months --quarters --annual --long --output",
    ),
    "dedupe": (_dedupe, "serving table"),
    "reload-year": (_reload_year, "staging serving year"),
    "model": (_refresh_model, "serving target --output"),
    "expose": (_create_views, "serving database"),
    "sql": (_sql, "serving statement --output"),
    "tables": (_list_tables, "serving --output"),
    "drop": (_drop, "serving table"),
    "reclaim": (_reclaim, "serving"),
    "query": (_query, "name data_dir --output"),
    "queries": (_queries, ""),
    "seal": (_encrypt, "source target --output"),
    "unseal": (_decrypt, "source target --output"),
    "rotate-key": (_rotate_key, "source target --output"),
    "new-key": (_generate_key, ""),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Keys are read only from the environment to keep them out of process lists."""
    parser = argparse.ArgumentParser(prog="margenta", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("margenta").setLevel(logging.INFO)
    try:
        if (result := args.action(args)) is not None:
            _write_or_show(result, args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"margenta: {error}\n")
