"""URL rules against testing every rule on every URL."""

from __future__ import annotations

import random
import re

from citylake.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("a.example.net", "/en/x/", "block")]


def _judge(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fitting = [(len(h + p), h + p, action) for h, p, action in RULES
               if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
    best = max(fitting, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_longest_fitting_rule_wins(spark):
    r = random.Random(1)
    urls = [None, "", "net/", "http://", "http://NET", "http://net/", "x://y://net/en/", "http://a.b.example.net/en/?q=/x",
            "https://example.com/de", "https://example.com//de/", "http://example.net#/en/", "http://net.org/fr/a\nb", "http://.net/",
            "http://example.net./en/", "http://a.example.net/en/x/" + "y/" * 30_000, "http://" + "a." * 30_000 + "example.net/en/x/"]
    hosts, paths = ["a.example.net", "www.Example.com", "example.org", "notexample.net", "net"], ["", "/", "/en", "/en/x", "/en/x/y", "/de/1", "/fr/"]
    urls += [f"https://{r.choice(hosts)}{r.choice(paths)}{r.choice(['', '?a=b', '#top'])}" for _ in range(80)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    out = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(p.host, p.path, p.rule, p.verdict) for p in out] == [_judge(u) for u in urls]
    assert judge_urls(pages.limit(0), rules).count() == 0
