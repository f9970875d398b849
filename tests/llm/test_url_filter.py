from letralake.llm.jobs import URL_RULES
from letralake.llm.url_filter import judge_urls


def judge_by_hand(url, rules, default="allow"):
    url = url or ""
    at = url.find("://")
    rest = url[at + 3:] if at >= 0 else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [(len(h + p), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[1], best[2] if best else default


URLS = [None, "", "no scheme", "http://net", "http://net/", "https://A.Example.NET/en/x?q#f",
        "http://example.net/en", "http://notexample.com/de/1", "http://x.example.com/de/1#a/b",
        "http://www.site.org/fr/", "http://www.site.org/FR/", "ftp://org?x=http://a.net/b",
        "http://" + "a." * 5000 + "net/x", "http://ÄB.net/é", "http://a.net/x\ny", "http://a.net//fr/",
        "http://a.net/", "http://a.net/"]


def test_agrees_with_judging_by_hand(spark):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)],
                                  "page_id long, url string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in
           judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string")).collect()}
    assert got == {i: judge_by_hand(u, URL_RULES) for i, u in enumerate(URLS)}


def test_long_list_of_single_pages(spark):
    rules = [(f"h{i}.com", f"/p{i}", "block") for i in range(3000)] + [("h7.com", "/p70", "allow")]
    urls = [f"http://www.h{i}.com/p{i}{i % 2}" for i in range(0, 6000, 7)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame(rules + [(None, "/", "block"), ("x.com", None, "block")],
                                   "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, listed).collect()}
    assert got == {i: judge_by_hand(u, rules) for i, u in enumerate(urls)}


def test_empty_list_and_empty_table(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert judge_urls(pages, none, default="block").first()["verdict"] == "block"
    some = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), some).count() == 0
