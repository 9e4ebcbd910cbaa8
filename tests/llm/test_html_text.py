"""Pages made up for the test, with the parts that surround an article."""

from __future__ import annotations

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keelson.llm.html_text import extract_text, main_text

LONG = "The river rose in the night, and by morning the lower fields were under water, as they had been the year before."
AROUND = ("<html><head><title>T</title><style>p { margin: 0 }</style><script>var a='</p><p>no';</script></head><body><nav><a href=/>Home</a></nav>"
          "<div class='cookie-notice'>We use cookies, as all do, and ask you, dear reader, to agree with that.</div>{}"
          "<div id=comments><p>" + LONG + " says a reader</p></div><form>Name <input></form><footer>All rights, and so on</footer></body></html>")


@pytest.mark.parametrize("article, text", [
    (f"<article><h1>Flood</h1><p>{LONG}</p><p>{LONG}</p></article>", f"Flood\n{LONG}\n{LONG}"),
    (f"<div class=text><h2>Flood</h2><p>{LONG}<p>A &amp; B&nbsp;&#8212; <b>bo</b>ld\n  text<br>next<ul><li>one<li>two</ul></div>",
     f"Flood\n{LONG}\nA & B — bold text next\none\ntwo"),
    (f"<div><div><p>{LONG}</p></div><div><p>{LONG}</p></div></div>", f"{LONG}\n{LONG}"),
    (f"<main><header><h1>Flood</h1></header><p>{LONG}</p><aside>Read also</aside><p>Short end.</p></main>", f"Flood\n{LONG}\nShort end."),
])
def test_the_article_is_kept_and_the_rest_left_out(article, text):
    assert main_text(AROUND.replace("{}", article, 1)) == text


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article>{}</article></div>",
    "<article class='post comments-open'>{}</article>",
    "<div class='layout has-sidebar'><div>{}</div></div>",
    "<div class='share'><article class='post comments-open'>{}</article></div><div class=related><article>A teaser</article></div>",
])
def test_wrappers_that_sound_like_side_parts_keep_their_article(page):
    text = f"<p>{LONG}</p>" * 4
    assert main_text(AROUND.replace("{}", page.replace("{}", text), 1)) == "\n".join([LONG] * 4)


@pytest.mark.parametrize("end", ["<div><p>Short end.</p></div>", "<ul><li>Short end.</ul>", "<blockquote>Short end.</blockquote>", "<pre>Short end.</pre>", "<p>Short end.</p>", "Short end."])
def test_short_parts_beside_the_best_container_stay(end):
    links = "<ul><li><a href=/a>Read this</a><li><a href=/b>Read that</a></ul>"
    page = f"<div><div>{f'<p>{LONG}</p>' * 4}</div>{end}{links}</div>"
    assert main_text(AROUND.replace("{}", page, 1)) == "\n".join([LONG] * 4 + ["Short end."])


@pytest.mark.parametrize("page", [
    "<form action=/post><div id=content><article>{}</article></div></form>",
    "<form action=/post><div>{}</div></form>",
    "<article><form>{}</form></article>",
])
def test_forms_around_the_article_keep_it_and_others_stay_out(page):
    search = "<form role=search><p>Search this site, or ask us</p><input></form>"
    text = f"<p>{LONG}</p>" * 4
    assert main_text(AROUND.replace("{}", search + page.replace("{}", text), 1)) == "\n".join([LONG] * 4)
    whole = f"<body><form action=/post>{search.replace('form', 'div')}{page.replace('{}', text)}<p class=notice>Cookies</p></form></body>"
    assert main_text(whole) == "\n".join([LONG] * 4)


def test_paragraphs_named_like_side_parts_go_if_they_are_links():
    page = ("<article><p>{0}</p><p class='share-price'>Shares fell by a tenth.</p><p class=share><a href=/x>Share this</a></p>"
            "<p class='ad-note'>Buy two, get one.</p><p>{0}</p></article>").replace("{0}", LONG)
    assert main_text(AROUND.replace("{}", page, 1)) == f"{LONG}\nShares fell by a tenth.\n{LONG}"


def test_comments_longer_than_the_article_stay_out():
    comments = f"<div class=comments>{f'<article class=comment><p>{LONG}</p></article>' * 9}</div>"
    assert main_text(f"<body><article><p>{LONG}</p><p>The end.</p></article>{comments}</body>") == f"{LONG}\nThe end."


def test_a_page_of_nothing_but_side_names_is_read():
    assert main_text("<div class=notice>The office is closed.</div>") == "The office is closed."


@given(st.lists(st.sampled_from(["<p>", "</p>", "<div>", "</div>", "<b>", "</a>", "<a href=x>", "text, ", "<li>", "</ul>", "<table>", "<td>", "<!", "<![x", "&#x;", "&", "<", "\0", "<script>"]))
       .map("".join))
def test_broken_markup_gives_some_text(html):
    assert "\n\n" not in main_text(html)


def test_deep_and_long_pages():
    assert main_text("<div>" * 5000 + LONG) == LONG
    assert len(main_text(f"<p>{LONG}</p>" * 3000)) == 3000 * (len(LONG) + 1) - 1


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "", "x"), (None, "u", f"<p>{LONG}", "x"), (None, "u", f"<p>{LONG}", "x")],
                                  "page_id long, url string, html string, text string")
    found = sorted(extract_text(pages).collect(), key=lambda r: r.n_chars)
    assert [(r.text, r.n_chars) for r in found] == [("", 0), ("", 0), (LONG, len(LONG)), (LONG, len(LONG))]
    assert extract_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("slip", ["<![foo[bar]]>", "<![if IE]>", "<![", "<!-- never closed ", "<!>", "</>", "<?php x ?>", "<![CDATA[x]]>", "<a title='x"])
def test_malformed_markup_does_not_cost_the_rest_of_the_page(slip):
    long = "Some sentences, with commas, that are long enough to count as an article of their own. " * 2
    text = main_text(f"<body><article><p>First. {long}</p>{slip}<p>Second. {long}</p></article></body>")
    assert "First." in text and "Second." in text


@pytest.mark.parametrize("part", ["<a ", "<a b='", "<!--", "<div>", "<", "</b", "<script>", "<div><p>word, "])
def test_endless_slips_take_time_in_proportion_to_the_page(part):
    start = time.process_time()
    main_text(part * 20_000)
    assert time.process_time() - start < 20
