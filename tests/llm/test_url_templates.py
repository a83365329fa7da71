from pyspark.sql import functions as F

from logtally.llm.url_templates import judged

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}


def verdicts(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return [tuple(r)[1:] for r in sorted(judged(pages, RULES).drop("url").collect())]


def test_parts_and_rules(spark):
    urls = ["https://A.Example.net/en/1?x=://y/", "http://example.net/de", "x.net", None, "", "ftp://net", "http://net/#", "a://b://c/d", "https://www.example.com/de/3/#/en", "https://notexample.com/de/3", "HTTP://ÄB.net/\n/é?"]
    want = [("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
            ("net", "", None, "allow"), ("net", "/", "net/", "block"), ("b:", "//c/d", None, "allow"), ("www.example.com", "/de/3/", "example.com/de/", "block"), ("notexample.com", "/de/3", None, "allow"), ("Äb.net", "/\n/é", "net/", "block")]
    assert verdicts(spark, urls) == want


def test_a_site_of_bad_pages_takes_the_rest_along(spark):
    bad = [f"http://spam.example.com/de/{i}" for i in range(400)]
    mixed = [f"http://fine.example.com/{lang}/{i}" for i in range(200) for lang in ("de", "en")]
    rest = ["http://spam.example.com/xx/1", "http://spam.example.com/about", "http://fine.example.com/yy/1"]
    got = [v[-1] for v in verdicts(spark, bad + mixed + rest)]
    assert got[:400] == ["block"] * 400 and got[400:800] == ["block", "allow"] * 200
    assert got[800:] == ["block", "allow", "allow"]


def test_empty_table_and_clashing_columns(spark):
    pages = spark.createDataFrame([("http://a.net/x", 1, "y"), ("http://a.net/x", 1, "y")], "url string, host int, label string")
    assert judged(pages, RULES).columns == ["url", "label", "host", "path", "rule", "verdict"]
    assert [r.verdict for r in judged(pages, RULES).collect()] == ["block"] * 2
    assert judged(pages.limit(0), RULES).withColumn("x", F.lit(1)).count() == 0
