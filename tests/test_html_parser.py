"""The page parser on small made-up pages: entities, nesting, broken markup and links."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from autolot.sources.html_pages import parse_batches, parse_page


def _parts(body, url="https://m.test/cars?page=1"):
    parts = parse_page(1, url, body)
    arts = [p for p in parts if p["part"] == "article"]
    page = [p for p in parts if p["part"] == "page"][0]
    links = [p for p in parts if p["part"] == "link"]
    return arts, page, links


def test_entities_are_decoded_in_text_and_attributes():
    arts, page, _ = _parts('<article class="car-card" data-brand="A&amp;B"><span data-field="title">'
                           'Car &lt;1&gt; &quot;x&quot; &#39;y&#39;</span></article>')
    assert arts[0]["attrs"]["data-brand"] == "A&B"
    assert arts[0]["fields"]["title"] == "Car <1> \"x\" 'y'"
    assert page["fields"]["title"] == "Car <1> \"x\" 'y'"


def test_nested_elements_join_their_text_and_first_field_wins():
    arts, _, _ = _parts('<article class="faq-item"><div data-field="answer"> one <b>two</b> three </div>'
                        '<p data-field="answer">later</p></article>')
    assert arts[0]["fields"]["answer"] == "one two three"


def test_unclosed_field_is_absent_and_fields_outside_articles_stay_on_the_page():
    arts, page, _ = _parts('<span data-field="mileage">12,000 km</span>'
                           '<article class="car-detail" data-car-id="9"><span data-field="title">cut here')
    assert arts[0]["attrs"]["data-car-id"] == "9" and "title" not in arts[0]["fields"]
    assert page["fields"]["mileage"] == "12,000 km" and "mileage" not in arts[0]["fields"]


def test_void_and_self_closed_elements_do_not_swallow_fields():
    arts, _, _ = _parts('<article class="car-card"><img data-field="photo" src="x.png">'
                        '<br/><span data-field="price">1,250만원</span></article>')
    assert arts[0]["fields"] == {"price": "1,250만원"}


def test_links_resolve_against_the_page_url():
    _, _, links = _parts('<a href="/cars/5">a</a><a rel="next" href="?page=2">n</a>'
                         '<a href="https://other.test/x">o</a><a name="no-href">z</a>')
    assert [(p["href"], p["rel"], p["url"]) for p in links] == [
        ("/cars/5", None, "https://m.test/cars/5"),
        ("?page=2", "next", "https://m.test/cars?page=2"),
        ("https://other.test/x", None, "https://other.test/x"),
    ]


def test_empty_and_missing_bodies_give_an_empty_page():
    for body in ["", None, "<<<>>>"]:
        arts, page, links = _parts(body)
        assert arts == [] and links == [] and page["fields"] == {}


# Made-up contents of each kind of page.
ARTICLES = {
    "cards of a crawl": '<article class="car-card" data-car-id="7"><b data-field="title">Car</b></article>',
    "links": '<a rel="next" href="/cars?page=2">n</a><a href="/cars/7">Car</a>',
    "listing cards with all fields": '<article class="car-card" data-car-id="7" data-brand="a" data-status="SOLD"><b data-field="title">Car</b>'
                                     '<b data-field="price">1,250만원</b><b data-field="mileage">9 km</b></article>',
    "cards compared with other records": '<article class="car-card" data-car-id="7" data-listing-number="L7" data-model-year="2020"></article>',
    "change events": '<article data-change-event data-seq="7"><b data-field="run-key">r</b></article>',
    "questions": '<article class="faq-item" data-faq-id="7"><b data-field="question">Q</b></article>',
    "cards with a blank number": '<article class="car-card" data-car-id="7" data-listing-number=" "></article>',
    "listing details": '<b data-field="mileage">9 km</b><article class="car-detail" data-car-id="7"></article>',
    "run events": '<article data-generation-run-event data-run-id="7"><b data-field="run-key">r</b></article>',
}


@pytest.mark.parametrize("article", ARTICLES.values(), ids=ARTICLES.keys())
def test_memory_does_not_grow_with_the_pages_of_a_task(article):
    def peak(pages: int) -> int:
        batch = pa.RecordBatch.from_pydict({
            "page_id": range(pages), "url": ["https://m.test/"] * pages, "body": [article * 20] * pages})
        tracemalloc.start()
        try:
            assert sum(parts.num_rows for parts in parse_batches(iter([batch]))) == pages * len(parse_page(0, "", article * 20))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(1000) < 1.5 * peak(100)
