"""Readers of saved logs: exact round trips through written files."""

from linkharvest.sources.logs import LINK_EVENT_SCHEMA, scan_edit_log, scan_link_log


def test_link_log_gzip_round_trip(spark, scratch):
    rows = [
        ("A", "en:S", "+1", "c", "en", 1704067200000, ["http://x.example/", "y z"]),
        ("B", "e", "", "", None, 5, []),
        ("Cé", "de:K", "-3", "a * b", "de", 7, ["http://ü.example/\"q\"\\"]),
    ]
    df = spark.createDataFrame(rows, LINK_EVENT_SCHEMA)
    df.write.option("compression", "gzip").json(scratch + "/logs/week1")
    df.limit(1).write.option("compression", "gzip").json(scratch + "/logs/week2")
    back = scan_link_log(spark, scratch + "/logs/*/*.json.gz")
    got = sorted(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in back.collect())
    want = sorted([tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows] + [tuple(tuple(x) if isinstance(x, list) else x for x in rows[0])])
    assert got == want


def test_edit_log_replay(spark, scratch):
    lines = [
        "[[A]] M http://de.wiki.example/w/index.php?diff=2&oldid=1 * U * (+1) c",
        "[[Q1]]  http://www.wikidata.example/w/index.php?diff=2&oldid=1 * U * (+1) c",
        "",
    ]
    with open(scratch + "/notices.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = sorted((r.line, r.channel) for r in scan_edit_log(spark, scratch + "/notices.txt").collect())
    assert got == sorted([(lines[0], "#en.wikipedia"), (lines[1], "#wikidata.wikipedia")])
