"""Messages between the jobs: routing tagged producer output and encoding link events.

The edit producer writes tagged lines, ``Wiki-IRC-Message:`` for raw notices and
``Wiki-Links-Results:`` for link events; a router sends each line to its topic. Link events
travel as JSON objects with the event's seven fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.functions.text import ascii_trim

# Producer line tags and the topics they route to.
TAG_TOPICS = (("Wiki-IRC-Message:", "wiki-irc"), ("Wiki-Links-Results:", "wiki-links"))


def route_tagged_lines(lines: DataFrame) -> DataFrame:
    """``topic, value`` for each tagged line (``line`` as bytes): trimmed of ASCII white space, the
    tag removed once.
    Blank, untagged and non-UTF-8 lines are dropped."""
    text = ascii_trim(F.try_validate_utf8(F.col("line").cast("string")))
    topic = None
    value = None
    for tag, name in TAG_TOPICS:
        hit = text.startswith(tag)
        rest = F.substring(text, len(tag) + 1, 1 << 30)
        topic = F.when(hit, F.lit(name)) if topic is None else topic.when(hit, F.lit(name))
        value = F.when(hit, rest) if value is None else value.when(hit, rest)
    return lines.select(topic.alias("topic"), value.alias("value")).where(F.col("topic").isNotNull())


def link_event_json(events: DataFrame) -> "F.Column":
    """A link event as a JSON object; null fields are written as JSON null."""
    return F.to_json(
        F.struct("article", "editor", "delta", "comment", "language", "now", "links"), {"ignoreNullFields": "false"}
    )
