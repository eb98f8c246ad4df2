"""The command line: one command per job of the system, and one for the named queries."""

import argparse
import inspect
import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from chainsift import defaults
from chainsift.deployment import Deployment, read_settings
from chainsift.domain.addresses import normalize_addresses
from chainsift.domain.requests import answer_requests
from chainsift.errors import SetupError
from chainsift.jobs.dashboards import INDEX_COLUMNS, write_feeds
from chainsift.jobs.extract import Extract, count_dataset_rows
from chainsift.jobs.fraud_check import run_fraud_check
from chainsift.jobs.publishing import (
    publish_newest,
    publish_registry,
    publish_requested,
)
from chainsift.jobs.training import Trainer, load_landed_points
from chainsift.models.registry import load_spark_ml_model
from chainsift.plans.catalog import queries
from chainsift.schemas import TABLES, select_fields
from chainsift.session import build_session
from chainsift.sources.folders import Folder
from chainsift.sources.formats import FILE_FORMATS
from chainsift.sources.literals import literal_table
from chainsift.streaming.catalog import STREAMS
from chainsift.streaming.runner import AVAILABLE_NOW_TRIGGER, await_all, every
from chainsift.streaming.service import Service

Command = Callable[[Deployment, Namespace], DataFrame | None]


def _load_requests(
    site: Deployment, endpoint: str, addresses: Sequence[str]
) -> DataFrame:
    """A request for each of the addresses, or the table of requests if there are none."""
    if not addresses:
        return site.tables["score_requests"]
    schema = select_fields(
        TABLES["score_requests"], ["request_id", "endpoint", "address"]
    )
    asked = [
        (number, endpoint, address) for number, address in enumerate(addresses, start=1)
    ]
    return literal_table(site.spark, asked, schema)


def _list_saved_models(site: Deployment) -> DataFrame:
    saved = site.store.models.table().select("model_version", "saved_at")
    return saved.orderBy(desc("model_version"))


def extract(site: Deployment, args: Namespace) -> DataFrame:
    """Extract wallets, contracts, transactions, lending events, tokens and transfers to files."""
    output = Folder(site.spark, args.output)
    file_format = FILE_FORMATS.get(args.format)
    return count_dataset_rows(
        Extract(site.tables, output, args.chains, args.cutoff, file_format).run()
    )


def discover(site: Deployment, args: Namespace) -> DataFrame:
    """Publish the newest contract creations."""
    return publish_newest(
        site.tables, site.topic, args.chain, args.contracts, args.list_cap
    )


def intake(site: Deployment, args: Namespace) -> DataFrame:
    """Publish the named or else the requested contracts, unless they have been scored."""
    requests = _load_requests(site, "predict", args.addresses)
    store = site.store
    scored = store.index.read("address", wanted=normalize_addresses(requests))
    rejects = store.rejected_requests_folder
    return publish_requested(
        requests, scored, rejects, site.tables, site.topic, args.list_cap
    )


def backfill(site: Deployment, args: Namespace) -> DataFrame:
    """Publish every registered contract."""
    return publish_registry(site.tables, site.topic, args.chain, args.list_cap)


def stream(site: Deployment, args: Namespace) -> None:
    """Run streaming jobs side by side, each from its saved position."""
    trigger = every(args.every) if args.every else AVAILABLE_NOW_TRIGGER
    await_all([STREAMS[job](site, trigger) for job in dict.fromkeys(args.jobs)])


def train(site: Deployment, args: Namespace) -> DataFrame:
    """Train on the landed table and save the model."""
    trainer = Trainer(load_landed_points(site.store), site.store.models)
    if args.nightly:
        trainer.train_due_nights(time.time())
    elif trainer.points.isEmpty():
        raise SetupError("no usable message has been landed yet")
    elif args.warm_start:
        trainer.warm_start()
    else:
        trainer.train()
    return _list_saved_models(site)


def adopt(site: Deployment, args: Namespace) -> DataFrame:
    """Make a scaler and a k-means model that Spark ML saved the current model."""
    models = site.store.models
    models.save(*models.named([load_spark_ml_model(args.scaler, args.kmeans)]))
    return _list_saved_models(site)


def lookup(site: Deployment, args: Namespace) -> DataFrame:
    """Give the verdicts on the named contracts, or else answer the table of requests."""
    store = site.store
    requests = _load_requests(site, "result", args.addresses)
    return answer_requests(requests, store.verdicts(normalize_addresses(requests)))


def message(site: Deployment, args: Namespace) -> DataFrame:
    """Build the messages of the named contracts from the store's address book alone."""
    return site.store.addresses.messages(
        _load_requests(site, "predict", args.addresses)
    )


def dashboards(site: Deployment, args: Namespace) -> DataFrame:
    """Write the feeds of the two dashboards from the index."""
    index = site.store.index.read("address", *INDEX_COLUMNS)
    return write_feeds(index, Folder(site.spark, args.output))


def check(site: Deployment, args: Namespace) -> DataFrame:
    """Run the whole system once and answer the verdict requests."""
    return run_fraud_check(site.tables, site.topic, site.store, site.indexes)


def serve(site: Deployment, args: Namespace) -> None:
    """Run the standing system until it is stopped."""
    with Service(
        site.tables, site.topic, site.store, site.indexes, every(args.every)
    ) as service:
        service.start()
        service.wait()


def query(site: Deployment, args: Namespace) -> DataFrame:
    """Run a named query."""
    return queries()[args.name](site.spark, site.current_tables())


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number above zero")
    return int(text)


def _format_help_section(title: str, functions: Mapping[str, Callable]) -> str:
    lines = (
        f"  {name}: {inspect.getdoc(f).splitlines()[0]}"
        for name, f in functions.items()
    )
    return "\n".join([f"{title}:", *lines])


def _parser() -> ArgumentParser:
    parser = ArgumentParser("chainsift", description="Flag risky smart contracts.")
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def add(command: Command, epilog: str | None = None) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(command=command, save=None)
        sub.add_argument("--config", metavar="FILE", help="TOML file of the deployment")
        sub.add_argument("--data", metavar="FOLDER", help="folder of the source tables")
        sub.add_argument("--store", metavar="FOLDER", help="root of the store")
        if command not in (stream, serve):
            sub.add_argument(
                "--save", metavar="FOLDER", help="new folder for the whole result"
            )
            sub.add_argument(
                "--show", metavar="N", type=int, default=20, help="rows to print"
            )
        return sub

    sub = add(extract)
    sub.add_argument("output", help="folder of the nine datasets")
    sub.add_argument("--chains", nargs="+", default=defaults.CHAINS)
    sub.add_argument(
        "--cutoff", type=int, default=defaults.CUTOFF, help="in epoch seconds"
    )
    sub.add_argument(
        "--format",
        choices=["json", "parquet"],
        help="default: JSON lines, with transfers as CSV",
    )

    publishers = {command: add(command) for command in (discover, intake, backfill)}
    for sub in publishers.values():
        sub.add_argument("--list-cap", type=_positive, default=defaults.LIST_CAP)
    for command in (discover, backfill):
        publishers[command].add_argument("--chain", default=defaults.SCORED_CHAIN)
    publishers[intake].add_argument("addresses", nargs="*", metavar="ADDRESS")
    publishers[discover].add_argument(
        "--contracts", type=_positive, default=defaults.DISCOVERY_SIZE
    )

    sub = add(stream, _format_help_section("jobs", STREAMS))
    sub.add_argument("jobs", nargs="+", choices=STREAMS, metavar="JOB")
    sub.add_argument(
        "--every",
        metavar="SECONDS",
        type=_positive,
        help="keep running, at this interval",
    )

    mode = add(train).add_mutually_exclusive_group()
    mode.add_argument(
        "--warm-start", action="store_true", help="start from the current centres"
    )
    mode.add_argument(
        "--nightly", action="store_true", help="fit the nightly models that are due"
    )

    sub = add(adopt)
    sub.add_argument("scaler", help="folder of a StandardScalerModel")
    sub.add_argument("kmeans", help="folder of a KMeansModel")

    add(lookup).add_argument("addresses", nargs="*", metavar="ADDRESS")
    add(message).add_argument("addresses", nargs="+", metavar="ADDRESS")
    add(dashboards).add_argument("output", help="folder of the feeds")
    add(check)
    add(serve).add_argument(
        "--every",
        metavar="SECONDS",
        type=_positive,
        default=10,
        help="of the always-on jobs",
    )
    sub = add(query, _format_help_section("queries", queries()))
    sub.add_argument("name", choices=queries(), metavar="NAME")
    return parser


def _run(args: Namespace) -> None:
    settings = read_settings(args.config) if args.config else {}
    settings |= {
        name: value for name in ("data", "store") if (value := getattr(args, name))
    }
    site = Deployment(build_session(), settings)
    if args.save and Folder(site.spark, args.save).exists():
        raise SetupError(f"{args.save} exists already")
    result = args.command(site, args)
    if args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=66)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        _run(args)
    except (SetupError, AnalysisException) as problem:
        parser.exit(2, f"{parser.prog}: {problem}\n")
    except KeyboardInterrupt:
        parser.exit(130, f"{parser.prog}: stopped\n")
