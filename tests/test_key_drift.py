"""Crawled keys that the rules do not know or no longer find. Made-up lines."""

from __future__ import annotations

from marquee.operators.conform import keys_read
from marquee.plans import audits, specs
from marquee.sources.crawl import parse_crawl

SITE = "baidu_tieba"


def test_findings_per_site_and_month(spark, tmp_path):
    full = f'"site_name":"{SITE}","artist_name":["a"],"tiezi_counts":["1"]'
    lines = [
        ("weibotieba", "20170101", f'{{{full},"fans_counts":"2","mood":{{"x":1}}}}'),
        ("weibotieba", "20170201", f'{{{full},"fans_counts":7,"fans_counts":null}}'),
        ("weibotieba", "20170301", f'{{{full},"fans_counts":7}}'),
        ("weibotieba", "20170301", f'{{{full},"fans_counts":[7],"mood":null,"Mood":1.5}}'),
        ("weibotieba", "20170401", f'{{"site_name":[" {SITE} "],"artist_name":null,"tiezi_counts":""}}'),
        ("weibotieba", "20170401", '{"site_name":"elsewhere","other":1}'), ("weibotieba", "20170401", "{broken"),
        ("index_mark", "20170101", '{"site_name":"any","artist_title":[],"pc_zhishu":[],"mobile_zhishu":[],"total_zhihu":true}'),
    ]
    crawl = spark.createDataFrame(lines, "folder string, dt string, line string")
    audits.crawled_keys(crawl).write.parquet(str(tmp_path / "keys"))
    report = audits.schema_drift_report(spark.read.parquet(str(tmp_path / "keys"))).collect()
    assert {(r.site, r.dt, r.key, r.finding, r.lines, r.site_lines, tuple(r.types), r.last_seen) for r in report} == {
        (SITE, "20170101", "mood", "unknown", 1, 1, ("object",), None),
        (SITE, "20170301", "fans_counts", "retyped", 2, 2, ("array", "number"), "20170201"),
        (SITE, "20170301", "mood", "unknown", 1, 2, ("null",), "20170101"),
        (SITE, "20170301", "Mood", "unknown", 1, 2, ("number",), None),
        (SITE, "20170401", "fans_counts", "missing", 0, 1, (), "20170301"),
        ("any", "20170101", "find_name", "missing", 0, 1, (), None),
        ("any", "20170101", "total_zhihu", "retyped", 1, 1, ("boolean",), None),
    }


def test_keys_follow_the_rules_of_each_site(spark):
    assert keys_read(specs.SOCIAL)["weibo"] == ["fans_counts", "site_name", "stars_name", "weibo_counts"]
    albums, film = keys_read(specs.ALBUMS), set(keys_read(specs.MOVIES)["qq"])
    assert "album_counts" not in albums["wangyi"] and "album_counts" in albums["xiami"]
    assert {"step_count", "evalution_counts"} <= film and not {"step_counts", "evaluation_counts"} & film


def test_the_last_value_of_a_repeated_key_counts(spark):
    line = '{"site_name":"a","n":["1"],"site_name":"b","n":{"x":1,"x":2}}'
    row = parse_crawl(spark.createDataFrame([(line,)], "line string"), ["n"]).first()
    assert (row.status, row.site, row.n) == ("ok", "b", '{"x":2}')


def test_more_keys_do_not_read_an_object_more_often(spark):
    lines = spark.createDataFrame([(1, '{"site_name":["s"],"k1":[1,"a"],"k2":null,"k3":[""],"k4":"x","k4":"y"}')], "line_id long, line string")
    parsed = {n: parse_crawl(lines, [f"k{i}" for i in range(n)]) for n in (1, 60)}
    reads = {n: df._jdf.queryExecution().optimizedPlan().toJSON().count(".VariantGet") for n, df in parsed.items()}
    assert reads[1] == reads[60] > 0
    row = parsed[60].first()
    assert (row.status, row.site, row.k1, row.k2, row.k3, row.k4, row.k5) == ("ok", "s", '[1,"a"]', None, None, "y", None)
