"""Edit notices, lookups and crawl requests: hand-made notices and responses, plus SQL agreement."""

import datetime as dt
import json

import pytest
from helpers import duck_rows, rows_of
from linkharvest.operators import crawl, edits
from linkharvest.plans import wiki as W

NOTICE_SCHEMA = "line_id string, sender string, channel string, line string, received_at timestamp"
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
# a made-up edit notice for the tests
BASE = "[[Blue River]] M http://de.wikipedia.org/w/index.php?diff=20&oldid=10 * Sam * (+67) add source"


def notices(spark, lines, channel="#de.wikipedia"):
    rows = [(str(i), "rc-pmtpa", channel, line, T0) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, NOTICE_SCHEMA)


def test_parse_typical_line(spark):
    r = edits.parse_edit_notices(notices(spark, [BASE])).first()
    assert (r.article, r.editor, r.language, r.delta, r.comment, r.flags) == ("Blue_River", "de:Sam", "de", "+67", "add source", "M")
    req = edits.edit_api_requests(edits.parse_edit_notices(notices(spark, [BASE]))).first()
    assert req.kind == "compare"
    assert req.api_url == "http://de.wiki.example/w/api.php?action=compare&torev=20&fromrev=10&format=json"


@pytest.mark.parametrize(
    "line,kept",
    [
        (BASE.replace("Blue River", "Talk:Blue River"), False),
        (BASE.replace("Blue River", "Alien: Covenant"), False),
        (BASE.replace("] M h", "] MB h"), False),
        (BASE.replace("* Sam *", "* LinkBot *"), False),
        (BASE.replace("* Sam *", "* Talbot *"), False),
        (BASE.replace("* Sam *", "* Botanist *"), False),
        (BASE.replace("* Sam *", "* X bot *"), False),
        (BASE.replace("* Sam *", "* BOT Y *"), False),
        (BASE.replace("* Sam *", "* Robotics *"), True),
        (BASE.replace("* Sam *", "* Abbot_x *"), True),
        (BASE, True),
    ],
)
def test_article_and_bot_filters(spark, line, kept):
    out = edits.human_edits(edits.article_edits(edits.parse_edit_notices(notices(spark, [line]))))
    assert (out.count() == 1) == kept


def test_delta_comment_and_pieces(spark):
    lines = [
        BASE.replace("(+67) add source", "(0) x"),
        BASE.replace("add source", "a * b"),
        BASE.replace("] M h", "]  h"),
    ]
    rows = {r.line_id: r for r in edits.parse_edit_notices(notices(spark, lines)).collect()}
    assert (rows["0"].delta, rows["0"].comment) == ("", "")
    assert rows["1"].comment == "a"
    assert rows["2"].flags == ""


def test_new_page_plans_parse_lookup(spark):
    line = BASE.replace("?diff=20&oldid=10", "?oldid=10&rcid=5").replace("Blue River", "AC/DC (band)")
    req = edits.edit_api_requests(edits.parse_edit_notices(notices(spark, [line]))).first()
    assert req.kind == "parse"
    assert req.api_url == "http://de.wiki.example/w/api.php?action=parse&page=AC%2FDC_(band)&prop=externallinks&format=json"


def test_rejects_have_reasons(spark):
    lines = ["[[X]] http://a * b", "garbage * u * (+1) c", "\x0314[[A]] M http://x * u * (+1) c", ""]
    got = {r.line_id: r.reason for r in edits.notice_parse_rejects(notices(spark, lines)).collect()}
    assert got == {"0": "fewer than three pieces", "1": "bad first piece", "2": "bad first piece", "3": "fewer than three pieces"}


def test_replay_channel_inferred(spark):
    rows = [("1", "rc-pmtpa", None, BASE, T0), ("2", "rc-pmtpa", None, BASE + " www.wikidata.example", T0)]
    got = {r.line_id: (r.channel_used, r.language) for r in edits.edit_notice_replay(spark.createDataFrame(rows, NOTICE_SCHEMA)).collect()}
    assert got == {"1": ("#en.wikipedia", "en"), "2": ("#wikidata.wikipedia", "wikidata")}


def diff_body(*cells):
    html = "".join(f'<tr><td class="{cls}"><div>{text}</div></td></tr>' for cls, text in cells)
    return json.dumps({"compare": {"*": html}})


RESP_SCHEMA = "api_url string, body string, error string, fetched_at timestamp"


def test_classification_and_referrer(spark):
    links = [
        "https://a.example/", "http://web.archive.example/web/1", "http://archive.example",
        "ftp://a.example/", "//a.example/", "HTTP://a.example/", "https://archive.example/x", "http://a.archive.example/x",
    ]
    ev = spark.createDataFrame([("AC/DC_(band)", "en:S", "", "", "en", 0, links)],
                               "article string, editor string, delta string, comment string, language string, now long, links array<string>")
    useful = [r.useful for r in crawl.classify_links(ev).orderBy("pos").collect()]
    assert useful == [True, True, True, False, False, False, False, False]
    assert {r.v for r in crawl.link_crawl_requests(ev).collect()} == {"http://en.wikipedia.org/wiki/AC%2FDC_%28band%29"}


def test_batches_cover_every_request_once(spark):
    from linkharvest.operators.numbering import global_row_number

    reqs = spark.createDataFrame([(i, f"http://x/{i}", None) for i in range(1201)], "i long, u string, v string")
    numbered = global_row_number(spark, reqs.repartition(7), ["i"], "req_no").withColumn("job", crawl.F.lit("j")).withColumn("shard", crawl.F.lit("0"))
    batches = crawl.batch_numbered(numbered, ["job", "shard"], 500).orderBy("batch_no").collect()
    assert [b.size for b in batches] == [500, 500, 201]
    firsts = [json.loads(b.body)[0]["u"] for b in batches]
    assert firsts == ["http://x/0", "http://x/500", "http://x/1000"]
    assert json.loads(batches[0].body)[0] == {"u": "http://x/0", "v": None}


def test_monitored_and_replay_agree_with_sql(spark, sf001):
    for name, sql, tables in [
        ("monitored_edits", W.MONITORED_EDITS_SQL, ["edit_notices", "wiki_channels"]),
        ("edit_notice_replay", W.EDIT_NOTICE_REPLAY_SQL, ["edit_notices"]),
    ]:
        assert rows_of(getattr(W, name)(spark, sf001)) == duck_rows(sql, sf001, tables)


def test_parse_uses_no_python(spark, sf001):
    plan = W.parse_edit_notices(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_latency_quantiles_are_nearest_rank(spark):
    from linkharvest.operators.quantiles import nearest_rank_quantiles

    vals = [(k, float(v)) for k in ("a", "b") for v in range(1, 101 if k == "a" else 12)]
    df = spark.createDataFrame(vals, "k string, v double")
    got = {r.k: (r.p50, r.p90, r.p99) for r in nearest_rank_quantiles(df, "k", "v", {"p50": 50, "p90": 90, "p99": 99}).collect()}
    assert got == {"a": (50.0, 90.0, 99.0), "b": (6.0, 10.0, 11.0)}


def test_lookup_coverage_agrees_with_latency_totals(spark, sf001):
    from pyspark.sql import functions as F

    cov = W.lookup_coverage_daily(spark, sf001)
    per_kind = {
        r.kind: (r.planned, r.answered)
        for r in cov.groupBy("kind").agg(F.sum("n_planned").alias("planned"), F.sum("n_answered").alias("answered")).collect()
    }
    lat = {r.kind: (r.n_pairs + r.n_unanswered, r.n_pairs) for r in W.lookup_latency(spark, sf001).collect()}
    assert per_kind == lat
    shares = cov.select("answered_share").collect()
    assert all(0.0 <= r.answered_share <= 1.0 for r in shares)
