"""Run Claimloom's jobs. Paths may be on any file system that Spark can reach."""

import argparse
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom import __version__
from claimloom.operators.downloads import Downloader
from claimloom.operators.lexicon import Lexicon
from claimloom.operators.pictures import extract_image_urls
from claimloom.operators.prompts import LanguageModel
from claimloom.operators.silver import CleaningRules
from claimloom.plans import ingest
from claimloom.plans.end_to_end import RunFolder, RunInputs, RunOptions
from claimloom.plans.export import export_graph
from claimloom.plans.pictures import download_pictures
from claimloom.plans.questions import answer_questions
from claimloom.plans.refresh import GraphRefresh
from claimloom.plans.scorecards import PRECISION_REPORT, import_scorecards
from claimloom.plans.silver import build_silver
from claimloom.plans.training import OpinionModels
from claimloom.queries.index import all_queries
from claimloom.session import build_session
from claimloom.sources.message_log import open_log
from claimloom.sources.store import Store, Version
from claimloom.sources.tables import Tables
from claimloom.sources.web import connect_chat_endpoint
from claimloom.streaming.bronze import append_messages, route_messages
from claimloom.streaming.silver import maintain_silver

# The salt comes from the environment, because arguments show up in process lists and logs.
SALT_ENV_VAR = "CLAIMLOOM_SALT"

_MAX_DISPLAY_ROWS = 50
_LOG_HELP = "a folder, or kafka://SERVERS/TOPIC"
_TABLES_HELP = "a folder with one NAME.parquet per input table"

Arguments = argparse.Namespace
CommandResult = DataFrame | Version | None


def _build_cleaning_rules(args: Arguments) -> CleaningRules:
    if not os.environ.get(SALT_ENV_VAR):
        raise SystemExit(
            f"set {SALT_ENV_VAR} to the secret with which user names are hashed"
        )
    return CleaningRules(os.environ[SALT_ENV_VAR], pipeline_version=args.stamp)


def _build_language_model(args: Arguments) -> LanguageModel | None:
    if not args.model:
        return None
    if not args.model_url:
        raise SystemExit("--model needs --model-url")
    connect = partial(connect_chat_endpoint, args.model_url, args.model)
    return LanguageModel(args.model, connect, tasks=args.tasks)


def _build_graph_job(spark: SparkSession, args: Arguments) -> GraphRefresh:
    inputs = RunInputs(
        Tables(spark, args.tables),
        args.dumps,
        log=args.log and open_log(spark, args.log),
        model=_build_language_model(args),
        opinions=args.opinions and OpinionModels(spark, args.opinions),
        downloads=args.pictures and Store(spark, args.pictures),
        picture_model=args.picture_model and pkgutil.resolve_name(args.picture_model),
        archive_id=args.archive_id,
    )
    options = RunOptions(args.alias_recall, not args.no_indexes, args.batches)
    return GraphRefresh(
        inputs, args.output, _build_cleaning_rules(args), args.community, options
    )


def load_dumps(spark: SparkSession, args: Arguments) -> CommandResult:
    """Append JSON Lines dumps to bronze, all or nothing."""
    load = ingest.load_dumps_with_quarantine if args.quarantine else ingest.load_dumps
    return load(args.dumps, Store(spark, args.bronze), args.stamp, args.load_id)


def publish(spark: SparkSession, args: Arguments) -> CommandResult:
    """Publish a Parquet table of polled API objects to the message log."""
    listings = spark.read.parquet(args.listings)
    return ingest.publish_listings(listings, open_log(spark, args.log), args.stamp)


def consume(spark: SparkSession, args: Arguments) -> CommandResult:
    """Append the message log to bronze exactly once, resuming from the checkpoint."""
    bronze = Store(spark, args.bronze)
    start = route_messages if args.dead_letters else append_messages
    messages = open_log(spark, args.log).stream()
    start(
        messages, bronze, args.checkpoint or bronze.checkpoint, args.every
    ).awaitTermination()
    return bronze.version()


def follow(spark: SparkSession, args: Arguments) -> CommandResult:
    """Append the message log to bronze and keep silver current; use it in place of consume."""
    rules = _build_cleaning_rules(args)
    lexicon = Lexicon(spark.read.parquet(args.lexicon))
    bronze = Store(spark, args.bronze)
    silver = Store(spark, args.silver)
    messages = open_log(spark, args.log).stream()
    checkpoint = args.checkpoint or bronze.checkpoint
    stream = maintain_silver(
        messages, bronze, silver, lexicon, rules, checkpoint, args.every
    )
    stream.awaitTermination()
    return silver.version()


def clean(spark: SparkSession, args: Arguments) -> CommandResult:
    """Rebuild silver from bronze."""
    rules = _build_cleaning_rules(args)
    lexicon = Lexicon(spark.read.parquet(args.lexicon))
    bronze = Store(spark, args.bronze).read(ingest.POSTS)
    return build_silver(bronze, lexicon, rules, Store(spark, args.silver))


def download(spark: SparkSession, args: Arguments) -> CommandResult:
    """Fetch the pictures that silver links to and that are not yet done or given up."""
    links = extract_image_urls(Store(spark, args.silver).read(ingest.POSTS))
    return download_pictures(
        links, Store(spark, args.pictures), Downloader(tasks=args.tasks)
    )


def train(spark: SparkSession, args: Arguments) -> CommandResult:
    """Learn sentiment and stance from labelled claims, for run --opinions."""
    return OpinionModels(spark, args.opinions).train(spark.read.parquet(args.claims))


def run(spark: SparkSession, args: Arguments) -> CommandResult:
    """Go from raw posts to the loaded graph; run it again to resume after a stop."""
    return _build_graph_job(spark, args).run()


def refresh(spark: SparkSession, args: Arguments) -> CommandResult:
    """Carry new dumps, messages and entities into the graph of an earlier run."""
    return _build_graph_job(spark, args).refresh()


def ask(spark: SparkSession, args: Arguments) -> CommandResult:
    """Show the claims of a finished run that bear on a question."""
    folder = RunFolder(spark, args.run)
    columns = ["subreddit", "question_id", "question"]
    question = spark.createDataFrame(
        [(args.community, "asked", args.question)], columns
    )
    context = answer_questions(question, folder.graph, folder.indexes, args.posts)
    shown = [
        "head_name",
        "rel_type",
        "tail_name",
        "status",
        "evidence_post_id",
        "evidence_snippet",
    ]
    claims = context.filter("edge_rank > 0").groupBy(shown)
    nearness = F.min(F.struct("hop", "post_rank", "edge_rank")).alias("nearness")
    return claims.agg(nearness).orderBy("nearness").select(shown)


def import_cards(spark: SparkSession, args: Arguments) -> CommandResult:
    """Read a folder of filled scorecards, and show the precision that the annotators found."""
    store = Store(spark, args.verdicts)
    import_scorecards(args.cards, store)
    return store.read(PRECISION_REPORT)


def export(spark: SparkSession, args: Arguments) -> CommandResult:
    """Write the graph of a finished run as CSV files for a graph database."""
    return export_graph(RunFolder(spark, args.run).graph, args.output)


def history(spark: SparkSession, args: Arguments) -> CommandResult:
    """List the versions of a store, newest first."""
    return Store(spark, args.store).history().orderBy("version", ascending=False)


def compact(spark: SparkSession, args: Arguments) -> CommandResult:
    """Rewrite a table that many small commits have scattered."""
    store = Store(spark, args.store)
    return store.compact(args.table, store.rewrite(args.table, keep_full=True))


def query(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run a ready-made query over a folder of input tables."""
    result = all_queries()[args.name](spark, args.tables)
    return result.write.parquet(args.output) if args.output else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimloom", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--stamp", default=__version__, help="the pipeline_version of new rows"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable[..., CommandResult], **positionals: str
    ) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        added = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        added.set_defaults(job=job)
        for positional, meaning in positionals.items():
            added.add_argument(positional, help=meaning)
        return added

    job = command(load_dumps, dumps="a file, folder or glob", bronze="the bronze store")
    job.add_argument(
        "--quarantine", action="store_true", help="set invalid lines aside"
    )
    job.add_argument(
        "--load-id", help="a load with this id happens once, however often retried"
    )

    command(publish, listings="the polled objects", log=_LOG_HELP)

    layers = {
        "bronze": "the bronze store",
        "lexicon": "word lists",
        "silver": "the silver store",
    }
    job = command(consume, log=_LOG_HELP, bronze="the bronze store")
    job.add_argument(
        "--dead-letters", action="store_true", help="set invalid messages aside"
    )
    for stream in (job, command(follow, log=_LOG_HELP, **layers)):
        stream.add_argument(
            "--every", help="keep running, as in '10 minutes' (default: drain)"
        )
        stream.add_argument(
            "--checkpoint", help="where progress is saved (default: in bronze)"
        )

    command(clean, **layers)
    job = command(
        download,
        silver="the silver store",
        pictures="the store for files and their log",
    )
    job.add_argument("--tasks", type=int, default=8, help="tasks that fetch at a time")
    command(
        train,
        claims="a Parquet table of labelled claims",
        opinions="a folder for the models",
    )

    for start in (run, refresh):
        job = command(start, tables=_TABLES_HELP, output="the folder for all layers")
        job.add_argument(
            "--dumps", help="a file, folder or glob; each file is loaded once"
        )
        job.add_argument("--log", help=_LOG_HELP)
        job.add_argument(
            "--archive-id", default="archive", help="bronze_posts load once per id"
        )
        job.add_argument("--pictures", help="the store that download filled")
        job.add_argument(
            "--picture-model", help="MODULE:FUNCTION that loads a picture model"
        )
        job.add_argument(
            "--opinions", help="the folder that train filled (default: word lists)"
        )
        job.add_argument(
            "--community", action="append", help="repeat for several (default: all)"
        )
        job.add_argument(
            "--model", help="a language model for schemas and as the teacher"
        )
        job.add_argument("--model-url", help="the model's chat-completions endpoint")
        job.add_argument(
            "--tasks", type=int, default=8, help="tasks that call the model at a time"
        )
        job.add_argument(
            "--alias-recall", type=float, default=1.0, help="below 1, use hashing"
        )
        job.add_argument(
            "--batches", type=int, default=1, help="commits per step of a graph load"
        )
        job.add_argument(
            "--no-indexes", action="store_true", help="leave out what only ask needs"
        )

    job = command(
        ask, run="a run's output folder", community="where to look", question="in words"
    )
    job.add_argument(
        "--posts", type=int, default=20, help="how many posts to start from"
    )
    command(
        import_cards,
        cards="a folder of CSV files",
        verdicts="the store for the verdicts",
    )
    command(export, run="a run's output folder", output="a new folder")
    command(history, store="any store")
    command(compact, store="any store", table="one of its tables")

    job = command(query)
    job.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    job.add_argument("tables", help=_TABLES_HELP)
    job.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name, and print what it did."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    outcome = args.job(build_session(f"claimloom {args.job.__name__}"), args)
    if isinstance(outcome, Version):
        counts = {"rows_written": outcome.written, "rows_stored": outcome.table_rows()}
        print(json.dumps({"version": outcome.number, **counts}))
    elif outcome is not None:
        outcome.show(_MAX_DISPLAY_ROWS, truncate=100)
