"""Long and unusual texts; the notices, pages and strings here are made up for the tests."""

import time

import numpy as np
import pytest

from trafficgeo.llm import embeddings, html_text, licenses, secret_scan

MIT = (f"{licenses.SENTENCES['mit-grant'][0]}\n\n{licenses.SENTENCES['mit-notice'][0]}\n\n")
BSD = "\n".join(licenses.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
STORY = "The council voted on the new bridge after a long debate about its costs and its use for the people who live beside the river. "


def test_long_addresses_are_no_secrets_and_take_little_time():
    start = time.time()
    text = "see /news/" + "-".join(["how", "the", "council", "a", "b"] * 12) + "-1234567 and " + "-".join("ab" * 500) + "-12345"
    assert secret_scan.pattern_spans(text) == [] and secret_scan.entropy_spans(text, []) is not None
    assert time.time() - start < 5


def test_licences_in_long_and_named_notices(spark):
    texts = {1: MIT * 10_000, 2: f"Copyright 2020, Google Inc.\nAll rights reserved.\n\n{BSD}\nNeither the name of Google Inc. nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.",
             3: BSD + "\nNeither the name of the Example Project nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
             4: "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n",
             5: "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.", 6: "All rights reserved.", 7: BSD, 8: None}
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id int, text string, licenses string")
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(docs).collect()}
    assert got == {1: ["MIT"], 2: ["BSD-3-Clause"], 3: ["BSD-3-Clause"], 4: ["Apache-2.0"], 5: ["GPL-3.0"], 6: ["proprietary"], 7: ["BSD-2-Clause"], 8: []}
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("opening", ['<div class="elementor-widget-container">', '<div class="content with-sidebar">', '<div class="has-banner">', '<form id="page">', '<div class="widget"><main>', '<div class="post-widget"><article>'])
def test_articles_survive_the_names_around_them(opening):
    page = f'<nav>Home News</nav>{opening}<h1>Vote</h1><p>{STORY * 2}</p><p>{STORY * 2}</p></div></form><div class="cookie-banner"><p>{STORY}</p></div><div class="comments"><p>{STORY}</p></div><footer>Imprint</footer>'
    assert html_text.main_text(page) == "\n\n".join(["Vote", *[(STORY * 2).strip()] * 2])


def test_formulas_and_listings_stay():
    page = f"<body><p>{STORY}</p><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds.</p><pre>y = 2</pre><p>{STORY}</p></body>"
    assert html_text.main_text(page) == f"{STORY.strip()}\n\nSo x=1 holds.\n\ny = 2\n\n{STORY.strip()}"


def test_vectors_of_each_length_link_among_themselves(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=3).tolist()) for i in range(40)] + [(100, [1.0, 2.0]), (101, [1.0, 2.01]), (102, [-1.0, 2.0]), (103, [5.0])]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.999).collect()}
    assert len(got) == 44 and got[101].component_id == 100 and (got[100].n_links, got[102].n_links, got[103].n_links) == (1, 0, 0)
