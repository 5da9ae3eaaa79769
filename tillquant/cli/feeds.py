"""Commands for the event feeds and the user features."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tillquant.cli.options import (
    DATA_OPTION,
    OUTPUT_OPTION,
    CommandGroup,
    target_from_args,
    topic_from_args,
    option,
    stream_options,
    topic_options,
)
from tillquant.feeds import FEEDS, SESSIONS, TICKS, Feed
from tillquant.jobs import feeds as jobs
from tillquant.jobs.features import export_topic_features
from tillquant.operators.validation import Rules, build_feed_rules
from tillquant.sources.tables import read_table, stream_table
from tillquant.streaming import feeds as streams
from tillquant.streaming.features import maintain_user_features

commands = CommandGroup()

FEED = option("feed", "which feed", choices=list(FEEDS))


@commands.add(FEED, DATA_OPTION, topic_options)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a feed's archive to a topic as keyed JSON messages."""
    jobs.publish(_read_archive(spark, args), FEEDS[args.feed], topic_from_args(args))


@commands.add(FEED, DATA_OPTION, topic_options, stream_options)
def forward(spark: SparkSession, args: Namespace) -> None:
    """Stream a feed's events to a topic as new files arrive in its archive."""
    feed = FEEDS[args.feed]
    streams.forward(
        stream_table(spark, args.data, feed.archive),
        feed,
        topic_from_args(args),
        target_from_args(args),
    ).wait()


@commands.add(FEED, DATA_OPTION)
def check(spark: SparkSession, args: Namespace) -> int:
    """Validate a feed's archive against its rules; exit with status 1 if any rule fails."""
    results_df = jobs.validate_feed(
        _read_archive(spark, args), _rules(spark, args, FEEDS[args.feed])
    )
    return 0 if results_df.filter("NOT passed").isEmpty() else 1


@commands.add(FEED, DATA_OPTION, OUTPUT_OPTION)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split a feed's archive into a clean table and a quarantine table with failure reasons."""
    jobs.quarantine(
        _read_archive(spark, args), _rules(spark, args, FEEDS[args.feed]), args.output
    )


@commands.add(
    FEED, option("--source", "JSON Lines file or folder", required=True), OUTPUT_OPTION
)
def load_jsonl(spark: SparkSession, args: Namespace) -> None:
    """Load events from JSON Lines files, writing malformed lines to a separate table."""
    jobs.load_jsonl(spark, args.source, FEEDS[args.feed], args.output)


@commands.add(
    topic_options,
    option("--output", "the CSV folder or file to write or replace", required=True),
    option("--single-file", "write one file, not a folder", action="store_true"),
)
def export_features(spark: SparkSession, args: Namespace) -> None:
    """Build user features from the whole shop topic and write them as CSV."""
    export_topic_features(spark, topic_from_args(args), args.output, args.single_file)


@commands.add(
    FEED,
    topic_options,
    stream_options,
    option("--distinct", "land each distinct event once", action="store_true"),
)
def consume(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic from the earliest offset into a table of decoded events."""
    start_stream = streams.land_once if args.distinct else streams.consume
    start_stream(
        topic_from_args(args).follow(spark), FEEDS[args.feed], target_from_args(args)
    ).wait()


@commands.add(DATA_OPTION, topic_options, stream_options)
def maintain_features(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap the user feature table from the archive and update it incrementally from the shop topic."""
    archive_df = read_table(spark, args.data, SESSIONS.archive)
    maintain_user_features(
        archive_df, topic_from_args(args).follow(spark), target_from_args(args)
    ).wait()


@commands.add(FEED, DATA_OPTION, topic_options, stream_options)
def watch_rules(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of a topic's rule violations per hour."""
    feed = FEEDS[args.feed]
    streams.watch_rules(
        topic_from_args(args).follow(spark),
        feed,
        _rules(spark, args, feed),
        target_from_args(args),
    ).wait()


@commands.add(topic_options, stream_options)
def watch_funnel(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the shop topic's funnel metrics per hour and category."""
    streams.watch_funnel(
        topic_from_args(args).follow(spark), target_from_args(args)
    ).wait()


@commands.add(
    FEED,
    topic_options,
    stream_options,
    option("--seconds", "length of a window", type=int, default=5),
)
def watch_throughput(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of a topic's throughput per window, and show the latest rates after catching up."""
    feed = FEEDS[args.feed]
    messages_df = topic_from_args(args).follow(spark)
    report_df = streams.watch_throughput(
        messages_df, feed, target_from_args(args), args.seconds
    ).result()
    report_df.orderBy("window_end", ascending=False).show(truncate=False)


@commands.add(DATA_OPTION, topic_options, stream_options)
def track_quotes(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the latest valid gold quote per market and trade type."""
    streams.track_quotes(
        topic_from_args(args).follow(spark),
        _rules(spark, args, TICKS),
        target_from_args(args),
    ).wait()


def _read_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.data, FEEDS[args.feed].archive)


def _rules(spark: SparkSession, args: Namespace, feed: Feed) -> Rules:
    return build_feed_rules(read_table(spark, args.data, "field_domains"), feed)
