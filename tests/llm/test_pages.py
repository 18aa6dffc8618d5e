"""Main text of web pages: layouts, parts inside articles that aren't content, and the model's exactness. All pages are made up."""

import itertools
import math
import time

import pytest

from starmart.llm import pages

A = "The council met on Tuesday and agreed to repair the old mill before the winter, at a cost that nobody could name yet."
B = "Work starts in June, when the water is low and the wheel can be taken out."
LAYOUTS = {
    "comments": (f"<nav><a href=/>Home</a></nav><article><h1>Mill</h1><p>{A}</p><section class=comments><h3>Comments</h3><div class=comment><p>I remember the mill "
                 "from my childhood and am glad that it stays.</p></div></section></article>", f"Mill\n\n{A}"),
    "comment list": (f"<div id=wrap><div class=content><h1>Mill</h1><p>{A}</p><p>{B}</p><div class=comments><ul><li><p>Lovely, I will come and see it when it is open again."
                     "</p></li><li>Me too</li></ul></div></div></div>", f"Mill\n\n{A}\n\n{B}"),
    "parts inside": (f"<article><h1>Mill</h1><p>{A}</p><form><p>Subscribe to our letter and never miss any news.</p><input></form><div class=advertisement><p>Buy flour at half "
                     f"the price, this week only in our shop.</p></div><aside><p>The mill was built three hundred years ago by two brothers.</p></aside><p>{B}</p></article>",
                     f"Mill\n\n{A}\n\n{B}"),
    "unknown names": (f"<body><div class=zz1><p>{A}</p></div><div class=zz2><p>{B}</p></div></body>", f"{A}\n\n{B}"),
    "nested blocks": (f"<body><div class=q><div>{A}</div><div>{B}</div></div></body>", f"{A}\n\n{B}"),
    "long paragraph": (f"<div>{A} {B} {A} {B}</div>", f"{A} {B} {A} {B}"),
    "table": (f"<table><tr><td><a href=/>Home</a> <a href=/x>News</a></td><td><p>{A}</p><p>{B}</p></td></tr></table>", f"{A}\n\n{B}"),
    "no container": (f"<body><ul><li><a href=/>Home</a></li></ul><h1>Mill</h1><p>{A}</p><p>{B}</p><footer>All rights reserved by the mill.</footer></body>", f"Mill\n\n{A}\n\n{B}"),
    "linked paragraph": (f"<article><p><a href=/x>{A}</a></p><p>{B}</p></article>", f"{A}\n\n{B}"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    page, text = LAYOUTS[layout]
    assert pages.main_text(page, pages.load_model()) == text


def test_marginals_equal_a_sum_over_all_states():
    model = pages.load_model()
    nodes, _ = pages.parse(f"<article class=post><p>{A}</p><div class=comments><ul><li>Nice</li></ul></div></article><footer><p>Imprint</p></footer>")
    total, content = 0.0, [0.0] * len(nodes)
    for states in itertools.product((0, 1), repeat=len(nodes) - 1):
        states = (0, *states)
        weight = math.prod(model.features.get(f, (1.0, 1.0))[s] for n, s in zip(nodes[1:], states[1:]) for f in pages._features(n))
        weight *= math.prod(model.steps[n.tag in pages.GROUPS][states[n.parent]][s] for n, s in zip(nodes[1:], states[1:]))
        total += weight
        content = [c + weight * s for c, s in zip(content, states)]
    assert pages.marginals(nodes, model) == pytest.approx([c / total for c in content])


@pytest.mark.parametrize("piece", ['<p "', "<p ", "<!", '<a b="', "</script ", "<p ='", "<div>"])
def test_malformed_pages_take_linear_time(piece):
    start = time.perf_counter()
    pages.main_text(piece * 50_000, pages.load_model())
    assert time.perf_counter() - start < 5


def test_tables_with_repeated_rows_other_columns_and_no_rows(spark):
    page = LAYOUTS["comments"][0]
    rows = spark.createDataFrame([(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, None)], "page_id long, url string, html string, text string")
    assert sorted((r.page_id, r.text) for r in pages.extract_main_text(rows).collect()) == [(1, LAYOUTS["comments"][1])] * 2 + [(2, "")]
    assert pages.extract_main_text(rows.where("false")).count() == 0
