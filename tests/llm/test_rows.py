"""URL rules, vector search and chat formatting."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from steerage.llm import chat, url_rules, vector_search


def _slow_verdict(url):
    """Host, path and the longest fitting host rule, tried one by one."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([len(rest), *[rest.index(c) for c in "/?#" if c in rest]])
        host, rest = rest[:end].lower(), rest[end:]
        path = rest[: min([len(rest), *[rest.index(c) for c in "?#" if c in rest]])]
    fitting = [
        rule
        for rule in url_rules.SITE_RULES
        for site, _, start in [rule.text.partition("/")]
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start)
    ]
    best = max(fitting, key=lambda rule: len(rule.text), default=None)
    return host, path, best and best.text, best and best.verdict


URLS = [
    None, "", "no marker", "http://", "http://A.Example.NET/en/x?y#z", "http://example.net/en", "x://net/", "x://net",
    "http://notexample.com/de/1", "http://a.example.com/de/?u=://b.org/fr/", "http://evil.com?x.net/", "http://evil.com#.net/",
    "http://a.org/fr/", "http://a.org/FR/", "http://fr.org/de/fr/", "http://a.org:80/fr/", "http://x.com/" + "a/" * 50_000,
]


def test_site_rules_match_trying_every_rule(spark, data_dir):
    rows = [(k, url) for k, url in enumerate(URLS + URLS[4:6])]
    frame = spark.createDataFrame(rows, "page_id long, url string").withColumn("rule", F.lit("old"))
    judged = url_rules.judge_urls(frame, url_rules.SITE_RULES).collect()
    assert len(judged) == len(rows)
    for row in judged:
        host, path, rule, verdict = _slow_verdict(row.url)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict or "allow"), row.url
    for row in url_rules.page_url_verdicts(spark, data_dir).join(spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id").collect():
        assert (row.host, row.path, row.rule) == _slow_verdict(row.url)[:3]


def test_patterns_decide_only_without_a_site_rule(spark):
    frame = spark.createDataFrame([("http://a.com/x/ads/1",), ("http://a.com/x/adsy/1",), ("http://example.net/en/ads/",)], "url string")
    judged = {r.url[7:]: (r.verdict, r.pattern) for r in url_rules.judge_urls(frame, url_rules.SITE_RULES + url_rules.PATTERN_RULES).collect()}
    assert judged == {"a.com/x/ads/1": ("block", "*/ads/*"), "a.com/x/adsy/1": ("allow", None), "example.net/en/ads/": ("allow", None)}
    loose = (url_rules.UrlRule("*ad*", "block"),)  # it has no whole word, so it is tried on every URL
    assert url_rules.judge_urls(frame, loose).filter("verdict = 'block'").count() == 3
    assert url_rules.judge_urls(frame.filter("false"), loose).count() == 0


def test_url_query_uses_no_python(spark, data_dir):
    plan = url_rules.page_url_verdicts(spark, data_dir)._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Arrow", "Pandas"))


def test_vector_search_equals_comparing_everything(spark):
    random = np.random.default_rng(2)
    vectors = {k: (random.normal(size=8) * random.uniform(0.1, 3)).tolist() for k in range(500)}
    vectors |= {500 + k: vectors[50] for k in range(10)}  # ties
    vectors |= {600: [3.0], 601: [], 602: [0.0] * 8}
    bad = {700: None, 750: [None] * 8, 800: [float("nan")] * 8, 850: [float("inf")] + [0.0] * 7}
    frame = spark.createDataFrame([*vectors.items(), *bad.items()], "vec_id long, embedding array<double>").repartition(5)
    found = vector_search.search_vectors(frame.filter("vec_id % 50 = 0"), frame).collect()
    whole = {k: np.pad(np.floor(np.array(v, float) * 256), (0, 8 - len(v))) for k, v in vectors.items()}
    expected = set()
    for query in (k for k in vectors if k % 50 == 0):
        scores = sorted((-int(whole[query] @ v), k) for k, v in whole.items() if k != query)[:5]
        expected |= {(query, rank, k, -score) for rank, (score, k) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == expected


def test_vector_search_of_few_and_huge_vectors(spark, monkeypatch):
    frame = spark.createDataFrame([(50, [1e30]), (100, [1e9, 1.0]), (3, [-1e9, 1.0])], "vec_id long, embedding array<double>")
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 1)
    found = {(r.query_id, r.vec_id): r.score for r in vector_search.search_vectors(frame.filter("vec_id >= 50"), frame).collect()}
    assert found == {(50, 100): 2**63 - 1, (50, 3): -(2**63), (100, 50): 2**63 - 1, (100, 3): -(2**63)}
    assert vector_search.search_vectors(frame, frame.filter("false")).count() == 0


def test_each_row_of_a_repeated_query_gets_its_own_neighbours(spark, monkeypatch):
    vectors = spark.createDataFrame([(k, [float(k), 1.0]) for k in range(1, 9)], "vec_id long, embedding array<double>").repartition(3)
    queries = spark.createDataFrame([(50, [1.0, 0.0]), (50, [1.0, 0.0]), (50, [-1.0, 0.0])], vectors.schema)
    for block in (vector_search.QUERY_BLOCK, 1):
        monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
        found = sorted((r.rank, r.vec_id) for r in vector_search.search_vectors(queries, vectors).collect())
        assert found == sorted([*enumerate([8, 7, 6, 5, 4], 1)] * 2 + [*enumerate([1, 2, 3, 4, 5], 1)])


def test_any_text_survives_formatting():
    random, formatter = Random(4), chat.ChatFormatter(chat.TURNS)
    parts = ["</s>", "[INST]", "<s>", "\\", "<", "[", "s>", "/s>", "INST]", "<\\/s>", "é", "\n"]
    draw = lambda: "".join(random.choices(parts, k=random.randint(0, 7)))
    for _ in range(5_000):
        turns = [(draw(), draw()) for _ in range(random.randint(0, 3))]
        assert formatter.read("".join(s.text for s in formatter.segments(turns)[0])) == turns
    with pytest.raises(ValueError):
        chat.ChatFormatter(chat.TURNS._replace(before_text="<<"))


def test_conversations_and_their_loss(spark):
    # Made-up turns.
    rows = [(1, 1, "assistant", "yes</s>"), (1, 0, "user", "ok?"), (1, 2, None, None), (2, 0, "assistant", "a"), (2, 0, "assistant", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit("old"))
    formatted = chat.format_conversations(frame)
    found = {r.conv_id: r for r in formatted.collect()}
    assert [s.text for s in found[1].segments if s.loss] == ["yes<\\/s>"]
    assert not found[1].in_order and not found[2].in_order and len(found[2].segments) == 6
    read = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.chat_digests(formatted).collect()}
    assert read == {1: (3, 7), 2: (2, 2)}
    assert chat.chat_digests(chat.format_conversations(frame.filter("false"))).count() == 0
