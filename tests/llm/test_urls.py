from pyspark.sql import functions as F

from skyfence.llm import urls


def parsed(spark, *addresses):
    rows = spark.createDataFrame([(a,) for a in addresses], "url string").select(urls.host_of(F.col("url")).alias("h"), urls.path_of(F.col("url")).alias("p"))
    return [tuple(r) for r in rows.withColumn("r", urls.rule_for(F.col("h"), F.col("p"), urls.RULES)).collect()]


def test_hosts_paths_and_rules(spark):
    assert parsed(spark, "HTTP://A.Example.NET/en/x?y=/z", "https://example.com/de/", "x://xnet/", "x://net", "x://a.org/fr/#q", "no address", None, "a://b://c/d", "x://É.net\n/q") == [
        ("a.example.net", "/en/x", "example.net/en/"), ("example.com", "/de/", "example.com/de/"), ("xnet", "/", None), ("net", "", None),
        ("a.org", "/fr/", "org/fr/"), ("", "", None), ("", "", None), ("b:", "//c/d", None), ("É.net\n", "/q", None)]


def test_trees_judge_what_no_rule_decides(spark):
    rows = [(k, f"http://{'a' * (k % 9 + 1)}.example.net/{'en' if k % 2 else '9' * 12}/{k}") for k in range(300)]
    others = [(1000 + k, f"http://abc.example.test/{'en' if k % 2 else '9' * 12}/{k}") for k in range(20)]
    pages = spark.createDataFrame([*rows, *others, (None, None)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages, urls.RULES).collect()}
    assert len(found) == 321 and set(found.values()) == {"allow", "block"}
    assert sum(found[i] == ("allow" if i % 2 else "block") for i, _ in others) >= 18


def test_without_labels_all_is_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.test/"), (1, None)], "page_id long, url string")
    assert [r.verdict for r in urls.judge_urls(pages, urls.RULES).collect()] == ["allow", "allow"]
    assert urls.judge_urls(pages.limit(0), urls.RULES).count() == 0
