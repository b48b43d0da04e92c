"""Wiki edit notices: selection, parsing, filtering and lookup planning.

A notice line reads ``[[title]] flags url * user * (±n) comment``. The jobs keep notices from the
announcer on a monitored channel, structure them, drop non-article and bot edits, and plan one
API lookup per edit. Every step is a column expression or a broadcast semi-join, so the whole
chain runs inside one whole-stage-codegen stage per input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkharvest.functions.text import JS_NON_SPACE, JS_SPACE, url_quote_component
from linkharvest.operators.dimensions import broadcast_if_small

ANNOUNCER = "rc-pmtpa"
ALL_TIERS = ("million", "hundred_thousand", "long_tail", "wikidata", "news")

# Host names used to plan lookups. Encyclopedia and news wikis share one API host pattern.
WIKI_API_BASE = "http://{language}.wiki.example/w/api.php"
WIKIDATA_API_BASE = "http://wikidata.example/w/api.php"
WIKIDATA_NOTICE_MARK = "www.wikidata.example"

# [[title]] flags url: the first piece of a notice.
FIRST_PIECE = r"^\[\[(.+?)\]\] (" + JS_NON_SPACE + r"*) (" + JS_NON_SPACE + r"+)$"
# (±n) then white space then the comment: the third piece.
DELTA_COMMENT = r"(?s)^\(([-+][0-9]+)\)" + JS_SPACE + r"(.*)$"
# 'bot' at the start or end of an ASCII word, any case.
BOT_NAME = r"(?i)(?<![A-Za-z0-9_])bot|bot(?![A-Za-z0-9_])"

REJECT_FEW_PIECES = "fewer than three pieces"
REJECT_FIRST_PIECE = "bad first piece"


def monitored_edits(
    edit_notices: DataFrame, wiki_channels: DataFrame, tiers=ALL_TIERS, announcer: str = ANNOUNCER
) -> DataFrame:
    """Notices sent by ``announcer`` on a channel of an enabled tier (exact match).

    The channel list is a dimension of a few hundred rows, so it is broadcast (after a size
    check) and the notices never shuffle; the hot channel costs nothing extra.
    """
    chans = wiki_channels.where(F.col("tier").isin(list(tiers))).select("channel").distinct()
    return edit_notices.where(F.col("sender") == F.lit(announcer)).join(
        broadcast_if_small(chans), "channel", "left_semi"
    ).select("line_id", "sender", "channel", "line", "received_at")


def job_notices(notices: DataFrame, channels: DataFrame) -> DataFrame:
    """Notices the edit job takes: from the announcer, on a listed channel or with no channel
    (a replayed notice, whose channel is then inferred from its text)."""
    listed = broadcast_if_small(channels.where(F.col("tier").isin(list(ALL_TIERS))).select("channel", F.lit(True).alias("_listed")).distinct())
    known = notices.where(F.col("sender") == ANNOUNCER).join(listed, "channel", "left")
    return known.where(F.col("_listed") | F.col("channel").isNull()).select("line_id", "sender", "channel", "line", "received_at")


def channel_used(channel_col: str = "channel", line_col: str = "line"):
    """The notice's channel, or for a replayed notice without one: wikidata if the line names the
    wikidata host, else the English encyclopedia."""
    return F.coalesce(
        F.col(channel_col),
        F.when(F.col(line_col).contains(WIKIDATA_NOTICE_MARK), F.lit("#wikidata.wikipedia")).otherwise(
            F.lit("#en.wikipedia")
        ),
    )


def channel_language(channel) -> "F.Column":
    """Text of a channel name between ``#`` and the first ``.``."""
    return F.regexp_extract(channel, r"#([^.]*)", 1)


def edit_notice_replay(edit_notices: DataFrame) -> DataFrame:
    """Each notice with the channel it is treated as coming from and that channel's language."""
    used = channel_used()
    return edit_notices.select(
        "line_id",
        used.alias("channel_used"),
        channel_language(used).alias("language"),
        "received_at",
    )


def _pieces(edit_notices: DataFrame) -> DataFrame:
    pieces = F.split(F.col("line"), r" \* ")
    first = F.get(pieces, 0)
    return edit_notices.select(
        "*",
        F.size(pieces).alias("_n_pieces"),
        F.regexp_extract(first, FIRST_PIECE, 1).alias("_title"),
        F.regexp_extract(first, FIRST_PIECE, 2).alias("_flags"),
        F.regexp_extract(first, FIRST_PIECE, 3).alias("_url"),
        first.rlike(FIRST_PIECE).alias("_first_ok"),
        F.get(pieces, 1).alias("_user"),
        F.get(pieces, 2).alias("_third"),
    )


def _reason():
    return (
        F.when(F.col("_n_pieces") < 3, F.lit(REJECT_FEW_PIECES))
        .when(~F.col("_first_ok"), F.lit(REJECT_FIRST_PIECE))
    )


def parse_edit_notices(edit_notices: DataFrame) -> DataFrame:
    """Structured edits: ``line_id, received_at, article, flags, url, user, editor, language,
    delta, comment``, plus ``channel``. Malformed lines are left out (see
    :func:`notice_parse_rejects`)."""
    parsed = _pieces(edit_notices).where(_reason().isNull())
    language = channel_language(channel_used())
    dc_ok = F.col("_third").rlike(DELTA_COMMENT)
    return parsed.select(
        "line_id",
        "received_at",
        F.regexp_replace(F.col("_title"), JS_SPACE, "_").alias("article"),
        F.col("_flags").alias("flags"),
        F.col("_url").alias("url"),
        F.col("_user").alias("user"),
        F.concat(language, F.lit(":"), F.col("_user")).alias("editor"),
        language.alias("language"),
        F.when(dc_ok, F.regexp_extract(F.col("_third"), DELTA_COMMENT, 1)).otherwise(F.lit("")).alias("delta"),
        F.when(dc_ok, F.regexp_extract(F.col("_third"), DELTA_COMMENT, 2)).otherwise(F.lit("")).alias("comment"),
        "channel",
    )


def notice_parse_rejects(edit_notices: DataFrame) -> DataFrame:
    """Notices that cannot be parsed, each with the reason."""
    return _pieces(edit_notices).select("line_id", "line", _reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def is_non_article():
    """Title contains a colon: a namespace page, or an article title the filter also drops."""
    return F.col("article").contains(":")


def is_bot():
    """Flagged ``B``, or a user name with ``bot`` at an ASCII word start or end, any case."""
    return F.col("flags").contains("B") | F.col("user").rlike(BOT_NAME)


def article_edits(edits: DataFrame) -> DataFrame:
    """Edits whose title has no colon."""
    return edits.where(~is_non_article())


def human_edits(edits: DataFrame) -> DataFrame:
    """Edits not made by bots."""
    return edits.where(~is_bot())


def edit_api_requests(edits: DataFrame) -> DataFrame:
    """One planned lookup per edit: ``kind`` (compare or parse) and ``api_url``.

    A notice URL naming both ``diff`` and ``oldid`` compares the two revisions; any other asks
    for the page's external links.
    """
    head, tail = WIKI_API_BASE.split("{language}")
    base = F.when(F.col("language") == "wikidata", F.lit(WIKIDATA_API_BASE)).otherwise(
        F.concat(F.lit(head), F.col("language"), F.lit(tail))
    )
    is_compare = F.col("url").contains("diff") & F.col("url").contains("oldid")
    diff = F.regexp_extract(F.col("url"), r"[?&]diff=([^&#]*)", 1)
    oldid = F.regexp_extract(F.col("url"), r"[?&]oldid=([^&#]*)", 1)
    compare_url = F.concat(base, F.lit("?action=compare&torev="), diff, F.lit("&fromrev="), oldid, F.lit("&format=json"))
    parse_url = F.concat(
        base, F.lit("?action=parse&page="), url_quote_component(F.col("article")), F.lit("&prop=externallinks&format=json")
    )
    return edits.select(
        "*",
        F.when(is_compare, F.lit("compare")).otherwise(F.lit("parse")).alias("kind"),
        F.when(is_compare, compare_url).otherwise(parse_url).alias("api_url"),
    )


def bot_share_by_channel(parsed_monitored: DataFrame) -> DataFrame:
    """Per channel: distinct edits, bot edits, non-article edits and the bot share."""
    edits = parsed_monitored.dropDuplicates(["line_id"])
    return (
        edits.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("n_edits"),
            F.count_if(is_bot()).alias("n_bot"),
            F.count_if(is_non_article()).alias("n_non_article"),
        )
        .withColumn("bot_share", F.col("n_bot").cast("double") / F.col("n_edits").cast("double"))
    )
