"""Article texts of page layouts whose wrappers are named like menus or forms. The pages are made up."""

import time

import pytest

from storepulse.llm.main_text import extract

PARAGRAPHS = [f"Paragraph {i} has some words of the article in it." for i in range(4)]
ARTICLE = "<h1>A headline</h1>" + "".join(f"<p>{x}</p>" for x in PARAGRAPHS)
TEXT = "\n\n".join(["A headline", *PARAGRAPHS])
MENU = '<div class="menu"><a href=/>Home</a> <a href=/b>More</a></div><div class="cookie-notice"><p>This page keeps cookies.</p></div>'


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content-sidebar-wrap"><main><article>{}</article></main></div>',
        '<div id="page" class="no-sidebar"><article>{}</article></div>',
        '<form id="aspnetForm"><article>{}</article></form>',
        '<div class="no-sidebar"><div class="content-sidebar-wrap"><div>{}</div></div></div>',
    ],
)
def test_wrappers_don_t_hide_the_article(page):
    assert extract(page.format(ARTICLE)) == TEXT
    assert extract(page.format(ARTICLE).replace(">", ">" + MENU, 1)) == TEXT


def test_section_named_after_its_heading_stays():
    section = '<section id="form-validation"><h2>Form validation</h2><p>Check all values.</p></section>'
    around = '<div id="newsletter"><h2>Stay in touch</h2><p>Subscribe to our letters.</p></div>'
    assert extract(f"<main>{ARTICLE}{section}{around}</main>") == f"{TEXT}\n\nForm validation\n\nCheck all values."


def test_many_unclosed_tags_take_little_time():
    began = time.process_time()
    assert len(extract("<div><p>a " + "<span class=x>b " * 40_000).split()) == 40_001
    assert time.process_time() - began < 20


def test_density_chooses_the_column_without_an_article_element():
    links = "".join(f"<li><a href=/{i}>Story number {i} in our list of stories</a></li>" for i in range(30))
    assert extract(f"<div><div><ul>{links}</ul></div><div>{ARTICLE}</div></div>") == TEXT
