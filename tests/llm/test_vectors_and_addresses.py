"""Inner-product search against brute force, and address rules and spelling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from estrato.llm.top_products import top_inner_products, whole_components
from estrato.llm.corpus import Stored
from estrato.llm.url_filter import judge_addresses, train_ratio


def test_best_products_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [list(map(float, rng.normal(size=6))) for _ in range(300)] + [[0.5] * 6] * 40 + [[1.0, 2.0]]
    rows = [(k, v) for k, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")]), (None, [1.0])]
    df = whole_components(spark.createDataFrame(rows, "vec_id long, vector array<double>"), "vector", 256)
    got = {tuple(r) for r in top_inner_products(df, F.col("vec_id") % 10 == 0, 3).collect()}
    whole = np.array([np.floor(256 * np.array(v + [0.0] * (6 - len(v)))) for v in vectors]).astype(int)
    expected = set()
    for q in range(0, len(whole), 10):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(len(whole)), -scores)) if k != q][:3]
        expected |= {(q, place, int(k), int(scores[k])) for place, k in enumerate(best, 1)}
    assert got == expected
    assert top_inner_products(df.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(0, [1.0, 0.0])] * 5 + [(k, [float(k), 1.0]) for k in range(1, 7)] * 2 + [(9, [1.0, 0.0]), (9, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = sorted(tuple(r) for r in top_inner_products(df, F.col("vec_id").isin(0, 9), 3).collect())
    by_first = [(1, 6, 6), (2, 5, 5), (3, 4, 4)]
    by_second = [(1, 1, 1), (2, 2, 1), (3, 3, 1)]
    assert got == [(0, *r) for r in by_first] + sorted((9, *r) for r in by_first + by_second)


def test_addresses_follow_the_longest_rule_or_their_spelling(spark):
    rules = (("block", "bad.com/"), ("allow", "bad.com/ok/"), ("allow", "good.org/"))
    urls = [f"http://pills{k}.bad.com/cheap-pills/{k}" for k in range(30)] + [f"http://news{k}.good.org/science/{k}" for k in range(30)]
    urls += ["HTTP://WWW.Bad.com/ok/1?x#y", "http://notbad.com", "x", None, "", "http://a.com/cheap-pills/77", "http://b.com/science/88"]
    rows = judge_addresses(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    got = {r.page_id: tuple(r)[1:5] for r in rows}
    assert got[60] == ("www.bad.com", "/ok/1", "bad.com/ok/", "allow") and got[61][:3] == ("notbad.com", "", None)
    assert [got[k] for k in (62, 63, 64)] == [("", "", None, "allow")] * 3
    assert got[65][3] == "block" and got[66][3] == "allow"
    assert {got[k][3] for k in range(30)} == {"block"} and {got[k][3] for k in range(30, 60)} == {"allow"}


def test_all_of_an_address_counts(spark):
    rules = (("block", "bad.com/"), ("allow", "good.org/"))
    urls = [f"http://bad.com/x?casino={k}" for k in range(30)] + [f"http://good.org/x?science={k}" for k in range(30)]
    rows = judge_addresses(
        spark.createDataFrame(list(enumerate([*urls, "http://a.de/x?casino=99", "http://a.de/x?science=99"])), "page_id long, url string"), rules
    ).collect()
    assert {r.page_id: r.verdict for r in rows if r.page_id >= 60} == {60: "block", 61: "allow"}


def test_weights_of_all_next_characters_come_from_distributions(spark):
    texts = [("abcab", "allow"), ("abd?", "allow"), ("xyzxx", "block"), ("ab", "block")]
    model = {r.gram: r.weight for r in train_ratio(spark.createDataFrame(texts, "text string, verdict string"), Stored(spark, "test")).collect()}
    # Both models know the context "ab" once each from its start; an unseen character there weighs as much as any other unseen one.
    assert len({round(model["ab" + c], 9) for c in "qrs"}) == 1 and "abq" in model and "qab" not in model
