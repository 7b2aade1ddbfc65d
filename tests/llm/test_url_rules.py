from gamekeep.llm.url_rules import judge_urls, rule_table

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("a.b.com", "", "block"),
]
URLS = [
    None,
    "",
    "no scheme",
    "http://Example.ORG/en/12?x=/es/",
    "https://sub.example.org/en/2#a",
    "http://notexample.org/es/",
    "http://org/",
    "http://org",
    "http://x.com/fr",
    "http://x.com/fr/a/b",
    "http://x.a.b.com?q",
    "http://é.com/fr/ünder://y",
    "://.org/a\nb",
    "http://example.org/es/" + "long/" * 3000,
]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, rest = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), rest[end:]
        path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fit = [
        (len(h + p), v, h + p)
        for h, p, v in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fit, default=(0, "allow", None))
    return host, path, best[2], best[1]


def test_rules_match_direct_comparison(spark):
    urls = URLS + URLS[3:5]
    pages = spark.createDataFrame([(k, u, "mine") for k, u in enumerate(urls)], "page_id long, url string, short string")
    rows = judge_urls(pages, rule_table(spark, RULES)).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {
        k: expected(u) for k, u in enumerate(urls)
    }
    assert {r.short for r in rows} == {"mine"}


def test_empty_tables_and_null_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame([(None, "/", "block")], "host string, path string, verdict string")
    assert judge_urls(pages, rules, default="block").first().verdict == "block"
    assert judge_urls(pages.limit(0), rule_table(spark, RULES)).count() == 0
