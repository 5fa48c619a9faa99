import html
import itertools
import random
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import collect_by_id, table
from wireloom.llm.block_training import fit_costs, fit_costs_to_markup
from wireloom.llm.main_text import Costs, Features, extract_main_text, main_text
from wireloom.llm.min_cut import find_source_side
from wireloom.llm.queries import page_main_texts, read_corpus

# All pages and reader comments below are synthetic test data.
TITLE = "The river rose"
FIRST_PARAGRAPH = "By morning the water stood a foot deep in the lower streets, and the ferry had stopped."
SHORT_PARAGRAPH = "Nobody slept."
LAST_PARAGRAPH = "The council met at noon and agreed to open the school hall to everyone who needed a bed."
ARTICLE = "\n".join([TITLE, FIRST_PARAGRAPH, SHORT_PARAGRAPH, LAST_PARAGRAPH])
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SHORT_PARAGRAPH}</p><p>{LAST_PARAGRAPH}</p>"
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul>'
READER_COMMENT = "I lived there for years and I never saw anything like it, what a dreadful thing it is."
LAYOUTS = {
    "semantic": (
        f"<header><h1>The Gazette</h1>{MENU}</header><main><article><header><h1>{TITLE}</h1>"
        f'<p class="byline">By a reporter</p></header>{BODY}<footer>Filed under weather.</footer>'
        f'</article><section id="comments"><article><p>{READER_COMMENT * 9}</p></article></section></main>'
        f"<aside><p>{READER_COMMENT}</p></aside><form><p>{READER_COMMENT}</p><button>Send</button></form>"
    ),
    "classes": (
        f'<div class="cookieBanner">{READER_COMMENT}</div><div class="page has-sidebar"><div id="nav">'
        f'{MENU}</div><h1>{TITLE}</h1><div class="entry-content tag-ads">{BODY}'
        f'<div class="share">{READER_COMMENT}</div></div><div class="sidebar"><p>{READER_COMMENT * 5}</div></div>'
    ),
    "meaningless names": (
        f'<div class="x1">{MENU}</div><div class="x2"><h1>{TITLE}</h1>{BODY}</div><div class="x3">'
        + f'<div class="x4"><div><a href="/u">reader</a></div><p>{READER_COMMENT}</p></div>'
        * 8
        + '</div><div class="x5">Printed on the banks of the river.</div>'
    ),
    "comments in the article": (
        f'<div id="topnav">Home News</div><article><h1>{TITLE}</h1>{BODY}<h3>2 comments</h3>'
        f'<div><p>{READER_COMMENT * 3}</div><p>{READER_COMMENT}</article><div class="sitefooter">{READER_COMMENT * 3}</div>'
    ),
    "table": (
        f"<table><tr><td>{MENU}<td><h1>{TITLE}</h1>{FIRST_PARAGRAPH}<br><br>{SHORT_PARAGRAPH}<br>{LAST_PARAGRAPH}"
        "<tr><td>&copy; The Gazette</table>"
    ),
    "sections": (
        f"{MENU}<div><h1>{TITLE}</h1><section><p>{FIRST_PARAGRAPH}<p>{SHORT_PARAGRAPH}</section>"
        f'<div class="ad">{READER_COMMENT}</div><section><p>{LAST_PARAGRAPH}</section></div>'
    ),
    "lead apart from the text": (
        f'<nav>{MENU}</nav><main><h1>{TITLE}</h1><div class="lead"><p>{FIRST_PARAGRAPH}</div>'
        f'<div class="text"><p>{SHORT_PARAGRAPH}<p>{LAST_PARAGRAPH}</div></main>'
    ),
    "second-level title": (
        f'<div id="header"><h1>The Gazette</h1>{MENU}</div><div class="post"><h2>{TITLE}</h2>'
        f'<div class="entry">{BODY}</div></div>'
    ),
    "comments as inner articles": (
        f"<article><h1>{TITLE}</h1>{BODY}<section>"
        + f"<article><p>{READER_COMMENT}</p></article>" * 3
        + "</section></article>"
    ),
    "open for comments": (
        f'<article class="post comments-open"><h1>{TITLE}</h1>{BODY}</article>'
        f'<div class="comments"><article><p>{READER_COMMENT * 40}</article></div>'
    ),
    "inline and custom chrome": (
        f'<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p> <span class="ad">{READER_COMMENT}</span><p>{SHORT_PARAGRAPH}</p>'
        f'<div aria-label="Advertisement">{READER_COMMENT}</div><p>{LAST_PARAGRAPH}</p>'
        f"<cookie-banner><p>{READER_COMMENT}</p></cookie-banner></article>"
    ),
    "wrapper named after its sidebar": (
        f'<div class="content-sidebar-wrap"><main><h1>{TITLE}</h1>{BODY}</main>'
        f"<aside>{READER_COMMENT}</aside></div><footer>{READER_COMMENT * 9}</footer>"
    ),
    "one form": f"<form><div>{MENU}</div><div><h1>{TITLE}</h1>{BODY}</div></form>",
    "flat": f"{MENU}<H1>{TITLE}</H1>{BODY}<p>&copy; The Gazette. All rights reserved",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = (
        f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout]}"
    )
    assert main_text(page) == ARTICLE


def test_strips_markup_decodes_entities_and_normalises_whitespace():
    page = (
        '<article><script>if (a < b) write("</p>x")</script><style>p {}</style><!-- <p>no</p> -->'
        '<p title="a > b">\n Fish &amp;&nbsp; <b>chi</b>ps\t&lt;3 &#x1F41F; 1 < 2'
        '<span hidden>no</span><svg><text>no</text></svg><p style="display: none">no'
        '<p>See <a href="/x">the map</a> for the closed roads.</article>'
    )
    assert (
        main_text(page) == "Fish & chips <3 🐟 1 < 2\nSee the map for the closed roads."
    )


def test_merges_paragraph_groups_under_same_title():
    paragraphs = f"<p>{FIRST_PARAGRAPH}</p><p>{LAST_PARAGRAPH}</p>"
    page = (
        f'{MENU}<div><h1>{TITLE}</h1><div class="x1">{paragraphs}</div><div class="ad">{READER_COMMENT}</div>'
        f'<div class="x2">{paragraphs}</div><div class="x3">{SHORT_PARAGRAPH}</div></div>'
    )
    assert main_text(page) == "\n".join(
        [TITLE, FIRST_PARAGRAPH, LAST_PARAGRAPH, FIRST_PARAGRAPH, LAST_PARAGRAPH]
    )


def test_inline_class_names_do_not_remove_body_text():
    page = f'<article><p>{FIRST_PARAGRAPH}<pre><span class="comment"># depth</span> x = 1</pre></article>'
    assert main_text(page) == f"{FIRST_PARAGRAPH}\n# depth x = 1"


def test_neighbouring_blocks_override_classifier():
    page = f'<article><p>{FIRST_PARAGRAPH}</p><p><a href="/map">Flood map</a> of the town<p>{LAST_PARAGRAPH}</article>'
    assert (
        main_text(page) == f"{FIRST_PARAGRAPH}\nFlood map of the town\n{LAST_PARAGRAPH}"
    )
    assert (
        main_text(page, Costs(adjacent=0, siblings=0))
        == f"{FIRST_PARAGRAPH}\n{LAST_PARAGRAPH}"
    )


def test_costs_fitted_to_labelled_pages_extract_link_list_articles(spark):
    def make_link_list_example(report_id):
        titles = [
            f"Report {report_id} on the state of river number {i}" for i in range(5)
        ]
        links = "".join(f'<p><a href="/r">{title}</a>' for title in titles)
        return f"<nav>{MENU}</nav><article>{links}</article>", "\n".join(titles)

    schema, (page, expected) = "html string, text string", make_link_list_example(99)
    costs = fit_costs(
        table(spark, [*map(make_link_list_example, range(30)), (None, None)], schema)
    )
    assert (main_text(page), main_text(page, costs)) == ("", expected)
    assert fit_costs(table(spark, [], schema)) == Costs()


def test_training_from_scratch_on_semantic_markup_generalises_to_non_semantic_pages(
    spark,
):
    def make_page(css_class):
        boilerplate = f'<nav>{MENU}</nav><div class="ad">{READER_COMMENT}</div>'
        return f'{boilerplate}<article class="{css_class}"><h1>{TITLE}</h1>{BODY}</article><footer>{SHORT_PARAGRAPH}'

    schema = "page_id long, html string"
    initial_costs = Costs(Features(*[0.0] * len(Features._fields)))
    pages = table(spark, enumerate(map(make_page, "abcdefghijklmnopqrst")), schema)
    fitted_costs = fit_costs_to_markup(pages, start=initial_costs)
    for layout in ("meaningless names", "table"):
        assert [
            main_text(LAYOUTS[layout], costs) for costs in (initial_costs, fitted_costs)
        ] == ["", ARTICLE]


def test_training_deduplicates_templates_and_ignores_unlabelled_pages(spark):
    schema = "page_id long, html string"
    page = LAYOUTS["semantic"]
    ignored_rows = [(None, page), (-1, None), (-2, ""), (-3, FIRST_PARAGRAPH)]
    duplicates = [(page_id, page) for page_id in (*range(40), 0)]
    single_page_costs = fit_costs_to_markup(table(spark, duplicates[:1], schema))
    assert (
        fit_costs_to_markup(table(spark, duplicates + ignored_rows, schema))
        == single_page_costs
        != Costs()
    )
    for rows, max_pages in ((ignored_rows, 9), ([], 9), (duplicates, 0)):
        assert fit_costs_to_markup(table(spark, rows, schema), max_pages) == Costs()


def test_costs_fitted_to_sample_generalise_to_unseen_layouts(spark, sample_dir):
    costs = fit_costs_to_markup(read_corpus(spark, sample_dir, "pages"))
    assert costs != Costs()
    assert {main_text(page, costs) for page in LAYOUTS.values()} == {ARTICLE}


@pytest.mark.parametrize("seed", range(40))
def test_min_cut_matches_brute_force(seed):
    rng, nodes = random.Random(seed), range(8)
    node_scores = [rng.randint(-6, 6) for _ in nodes]
    edges = [(*rng.sample(nodes, 2), rng.randint(0, 5)) for _ in range(11)]

    def compute_cost(labels):
        cut_weight = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        return cut_weight - sum(itertools.compress(node_scores, labels)), sum(labels)

    optimal_labels = min(
        itertools.product([False, True], repeat=len(nodes)), key=compute_cost
    )
    assert tuple(find_source_side(node_scores, edges)) == optimal_labels


@pytest.mark.parametrize(
    "broken", ["<div>", "<a ", '<p x="', "</b>", "<!--", "<![x", "&#9", "9"]
)
def test_parses_long_malformed_markup_in_one_pass(broken):
    assert main_text(f"<article>{BODY}</article>&#{broken * 50_000}").startswith(
        FIRST_PARAGRAPH
    )


def test_sample_output_matches_article_element_text(spark, sample_dir):
    actual = collect_by_id(page_main_texts(spark, sample_dir), "page_id")
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        assert tuple(actual[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    schema = "page_id long, url string, html string"
    cases = [
        (1, None, None, ""),
        (1, "u", "", ""),
        (None, "u", f"<nav>{MENU}</nav><footer>{READER_COMMENT}</footer>", ""),
        (2, "u", FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (
            3,
            "u",
            BODY * 20_000,
            "\n".join([FIRST_PARAGRAPH, SHORT_PARAGRAPH, LAST_PARAGRAPH] * 20_000),
        ),
    ]
    actual = extract_main_text(
        table(spark, [case[:3] for case in cases], schema)
    ).collect()
    assert list(map(tuple, actual)) == [(*case[:2], case[3]) for case in cases]
    assert extract_main_text(table(spark, [], schema)).collect() == []
