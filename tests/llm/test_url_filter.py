from tidecast.llm import url_filter

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]


def test_longest_rule_wins_and_the_rest_is_judged(spark):
    urls = {
        "http://A.example.COM/en/x?y": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://notexample.com/en/#a": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?q=/en/": ("example.com", "", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rows = {r.url: r for r in url_filter.judge(pages, RULES).collect()}
    for url, (host, path, rule, verdict) in urls.items():
        assert (rows[url].host, rows[url].path, rows[url].rule) == (host, path, rule)
        assert rows[url].verdict == verdict if verdict else rows[url].verdict in ("allow", "block")
    assert {r.verdict for r in url_filter.judge(pages, []).collect()} == {"allow"}


def made_up_pages(spark):
    """Addresses of hosts under com (allowed), net (blocked if long) and org (no rule), with columns named as the filter's own."""
    urls = [f"http://{'shop' if n % 2 else 'a'}{n}.{end}/{'x/9/8/7?a=1&b=2&c=3' if n % 2 else 'story'}" for n in range(120) for end in ("com", "net", "org")]
    return spark.createDataFrame([(n, url, [n], "mine", 0.5) for n, url in enumerate(urls)], "depth long, url string, features array<int>, suffix string, score double")


def test_trees_judge_by_spelling_and_leave_other_columns(spark):
    pages = made_up_pages(spark)
    rules = [("block", f"shop{n}.{end}/") for n in range(1, 120, 2) for end in ("com", "net")] + [("allow", "com/"), ("allow", "net/")]
    rows = url_filter.judge(pages.unionAll(pages.limit(1)), rules).collect()
    assert len(rows) == 361
    for row in rows:
        assert row.features == [row.depth] and row.suffix == "mine"
        assert row.verdict == ("block" if "shop" in row.url else "allow")
        assert (row.score > 0.5) == (row.verdict == "block") and (row.rule is None) == (".org/" in row.url)


def test_tables_without_rows_and_long_addresses(spark):
    pages = made_up_pages(spark)
    rules = [("allow", "com/"), ("block", "net/")]
    assert url_filter.judge(pages.limit(0), rules).count() == 0
    long = pages.limit(1).selectExpr("depth", "concat('http://b.org/', repeat('long/', 100000)) as url", "features", "suffix", "score")
    found = url_filter.judge(pages.unionAll(long), rules).where("length(url) > 1000").collect()
    assert len(found) == 1 and found[0].path.count("/") == 100_001 and found[0].verdict in ("allow", "block")
