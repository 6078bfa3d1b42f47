"""Producer and consumer jobs for the ad-click topic."""

from pyspark.sql import DataFrame

from shoptrail.operators import ad_clicks
from shoptrail.sources.tables import read_with_schema_of
from shoptrail.sources.topics import Topic, topic_writer
from shoptrail.streaming.run import StreamRun

LINES_FOLDER = "lines"


def publish_clicks(
    outbox: DataFrame, run: StreamRun, topic: Topic | None = None
) -> DataFrame:
    """Publish typed clicks as text lines to the ``lines`` directory, and to ``topic`` if given.

    Writes to the directory are exactly-once. Clicks with a null field go to the ``incomplete`` table.
    """
    lines = ad_clicks.format_clicks(outbox)
    run.execute(
        lines=run.appender(lines, LINES_FOLDER, "text"),
        incomplete=run.appender(ad_clicks.incomplete_clicks(outbox), "incomplete"),
        **({"topic": topic_writer(lines, topic)} if topic else {}),
    )
    return outbox.sparkSession.read.text(run.path(LINES_FOLDER)).toDF("line")


def ingest_clicks(messages: DataFrame, run: StreamRun) -> DataFrame:
    """Route each message to exactly one table: ``clicks`` if it parses, otherwise ``malformed``."""
    clicks = ad_clicks.parse_clicks(messages)
    run.execute(
        clicks=run.appender(clicks, "clicks"),
        malformed=run.appender(ad_clicks.malformed_messages(messages), "malformed"),
    )
    return read_with_schema_of(clicks, run.path("clicks"))
