import pytest

from kassaflow.llm.url_filter import fit_url_classifier, judge_urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


@pytest.fixture(scope="module")
def model(spark):
    """Made-up addresses; the unwanted ones are about bets."""
    sites = [("free-bets", True), ("garden", False)]
    forms = ["http://{}.example.net/en/1", "https://m.{}.example.net/a.html"]
    rows = [(form.format(f"{site}{i}"), bad) for i in range(20) for site, bad in sites for form in forms]
    return fit_url_classifier(spark.createDataFrame(rows + [(None, True)], "url string, blocked boolean"))


def found(spark, model, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    return [tuple(r)[1:5] for r in judge_urls(pages, model, rules).orderBy("page_id").collect()]


def test_parts_and_longest_rule(spark, model):
    assert found(spark, model, [
        "http://WWW.Example.org/es/1?x=/en/", "https://example.org/en/12", "http://a.example.org/en/2", "http://notexample.org/es/",
        "http://a.com/fr/x#y", "http://a.com/de/", "http://a.com/FR/", "http://org?x", "http://org/",
    ]) == [
        ("www.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("a.example.org", "/en/2", "org/", "allow"), ("notexample.org", "/es/", "org/", "allow"),
        ("a.com", "/fr/x", "com/fr/", "allow"), ("a.com", "/de/", "com/de/", "block"),
        ("a.com", "/FR/", None, "allow"), ("org", "", None, "allow"), ("org", "/", "org/", "allow"),
    ]


def test_classifier_decides_the_rest(spark, model):
    urls = ["https://m.free-bets77.example.net/en/5", "https://garden-shop.example.net/en/5"]
    assert [x[3] for x in found(spark, model, urls)] == ["block", "allow"]


def test_urls_without_parts(spark, model):
    out = found(spark, model, [None, "", "no scheme/x", "a://b://c/d", "http://" + "x" * 20_000 + "/\\n"], rules={})
    assert [x[:2] for x in out[:4]] == [("", ""), ("", ""), ("", ""), ("b:", "//c/d")]
    assert found(spark, model, []) == []
    with pytest.raises(ValueError):
        found(spark, model, [], rules={"org/": "maybe"})
