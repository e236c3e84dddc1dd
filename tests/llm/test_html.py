"""Tests for wrapper inference and article extraction on synthetic sites with known text."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rotorwatch.llm import queries
from rotorwatch.llm.html_extraction import extract_main_text, infer_host_wrappers
from rotorwatch.llm.html_tokens import tokenize
from rotorwatch.llm.main_content import extract_articles
from rotorwatch.llm.wrappers import infer_wrapper
from tests.llm.support import generate_text, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <h1> <li> <br> {}".split()
SITE_TEMPLATES = {
    "semantic": (
        "<head><title>{title}</title><style>p{{}}</style><script>'</p>{noise}'</script></head>"
        "<header><h1>The Daily</h1></header><nav>{menu}</nav><div class=ad>{noise}</div>"
        "<main><article><header><h1>{title}</h1></header>{body}<div class='share bar'>{noise}</div>"
        "<section id=comments>{comments}</section></article><aside>{noise}</aside></main>"
        "<form><label>{noise}</label></form><footer>{noise}</footer>"
    ),
    "named": (
        "<div class='page with-sidebar'><div id=cookieNotice>{noise}</div>"
        "<div class=menu>{menu}</div><div class='post-{n}'>"
        "<div class=title><h1>{title}</h1></div><div class=entry>{body}</div></div>"
        "<div class=sidebar><p>{noise}</p></div><div class=comment-list>{comments}</div></div>"
    ),
    "nameless": (
        "<div>{menu}</div><div>We use biscuits to improve your stay on this fine site.</div>"
        "<div><h1>{title}</h1>{body}<div>Tell a friend</div></div><div><div>{noise}</div></div>"
        "<section>{comments}</section><p>Imprint of the site</p>"
    ),
    "table": (
        "<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<p>Thanks for reading.</p>"
        "<tr><td>Imprint</table></form>"
    ),
}

# The numbered placeholders are the article's text blocks, in order.
LAYOUT_TEMPLATES = {
    "links_amid_prose": (
        "<article><h1>{0}</h1><ul>{menu}</ul><p>{1}<ul><li><a href=x>{2}</a></ul><p>{3}"
        "<p><a href=x>{4}</a></p><div><h3>Read on</h3><ul>{menu}</ul></div></article>"
    ),
    "link_beside_text": (
        "<article><h1><a href=x>{0}</a></h1><table><tr><td><a href=x>{1}</a><th>{2}</table>"
        "<dl><dt><a href=x>{3}</a><dd>{4}</dl></article>"
    ),
    "body_in_pieces": (
        "<div><h1>{0}</h1><div class=part><p>{1}<p>{2}</div><div class=ad>{noise}</div>"
        "<div class=quote>{3}</div><div class=part><p>{4}</div></div><div>{menu}</div>"
    ),
    "lead_before_body": (
        "<div><h1>{0}</h1><div class=lead>{1}</div><div class=body><p>{2}<p>{3}</div></div>"
    ),
    "lead_beside_headline": (
        "<main><div class=top><h1>{0}</h1><p>{1}</div>"
        "<div class=body><p>{2}<p>{3}<p>{4}</div></main>"
    ),
    "sections": (
        "<main><h1>{0}</h1><section><p>{1}</section><div class=ad>{noise}</div>"
        "<section><h2>{2}</h2><p>{3}<p>{4}</section></main>"
    ),
    "header_of_a_post": (
        "<header><h1>The Daily</h1></header>"
        "<div class=post><header><h1>{0}</h1></header><div class=text><p>{1}<p>{2}</div></div>"
    ),
    "nested_comments": (
        "<article><h1>{0}</h1><p>{1}<section><h2>Your say</h2><article><p>{noise}</article>"
        "</section></article>"
    ),
    "article_of_articles": "<article><h1>{0}</h1><article>{1}</article><article>{2}</article>",
    "inline_furniture": (
        "<article><h1>{0}</h1><p>{1}<span class=ad><span>Ad</span>{noise}</span></p>"
        "<ins class=adsbygoogle>{noise}</ins><p>{2}<p><a class=share href=x>{noise}</a></article>"
    ),
    "custom_elements": (
        "<site-nav>{noise}</site-nav><div><h1>{0}</h1><p>{1}</p><amp-ad>{noise}</amp-ad>"
        "<div aria-label=Advertisement>{noise}</div><p aria-label='Search for life'>{2}</div>"
    ),
    "page_within_a_form": (
        "<form><div class=menu>{menu}</div><div class=text><h2>{0}</h2><p>{1}<p>{2}</div></form>"
    ),
    "frame_named_after_its_sidebar": (
        "<div class=content-sidebar-wrap><article><h2>{0}</h2><p>{1}<p>{2}</article>"
        "<aside>{noise}</aside></div>"
    ),
    "subjects_as_anchors": (
        "<article><h1 id=social-media>{0}</h1><section id=binary-search><h2>{1}</h2><p>{2}"
        "</section><section id=reader-comments><p>{noise}</section></article>"
    ),
    "boxes_known_by_their_titles": (
        "<article><h1>{0}</h1><p>{1}<div class=x><span>Advertisement</span><p>{noise}</div><p>{2}"
        "<section><h3>12 Comments</h3><div><b>ann</b><p>{noise}</div></section></article>"
    ),
    "headline_apart": (
        "<div class=top><h1>{0}</h1></div><div class=notice>{noise}</div>"
        "<div class=text><p>{1}<h2>{2}</h2><ol><li>{3}</ol></div>"
        "<div class=comments><p>{noise}</div>"
    ),
}


def make_page(site, n):
    """Return the HTML of a synthetic page and its expected article text."""
    blocks = [
        generate_text(5, n),
        *(generate_text(25, 100 * n + k) for k in range(1 + n % 5)),
    ]
    links = "".join(
        f"<li><a href=/>{word}</a>" for word in generate_text(2 + n % 4, -n).split()
    )
    html = SITE_TEMPLATES[site].format(
        n=n,
        title=blocks[0],
        body="".join(f"<p>{block}" + "</p>" * (n % 2) for block in blocks[1:]),
        menu=f"<ul>{links}</ul>",
        noise=generate_text(8, -n - 1),
        comments=f"<div><h4>{generate_text(1, n)}</h4><p>{generate_text(60, -n - 2)}</p></div>"
        * (n % 4),
    )
    return html, "\n".join(blocks)


def extract_main_texts(*pages):
    return extract_articles(infer_wrapper(map(tokenize, pages)), len(pages))


def test_infers_text_slots_and_optional_and_repeated_elements():
    pages = [
        "<h1>A</h1><dl><dt>a<dd>1</dl>",
        "<h1>B</h1><h2>b</h2><dl><dt>b<dd>2<dt>c<dd>3</dl><p>x<p>y",
        "<h1>C</h1><dl><dt>d<dd>4</dl><p>z",
    ]
    expected = (
        "<h1>#text</>(<h2>#text</>)?<dl>(<dt>#text</><dd>#text</>)+</>(<p>#text</>)*"
    )
    assert str(infer_wrapper(map(tokenize, pages))) == expected
    assert str(infer_wrapper(map(tokenize, reversed(pages)))) == expected


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_only_article_text(site):
    pages, articles = zip(*(make_page(site, n) for n in range(1, 13)))
    assert extract_main_texts(*pages) == list(articles)


@pytest.mark.parametrize("site", ["semantic", "named"])
def test_extracts_from_single_page_with_descriptive_markup(site):
    for n in range(1, 6):
        html, article = make_page(site, n)
        assert extract_main_texts(html) == [article]


@pytest.mark.parametrize("n_pages", [1, 12])
@pytest.mark.parametrize("shape", LAYOUT_TEMPLATES)
def test_extracts_full_article_from_each_layout(shape, n_pages):
    pages, articles = [], []
    for n in range(n_pages):
        blocks = [
            generate_text(20, 10 * n + k)
            for k in range(len(re.findall(r"{\d}", LAYOUT_TEMPLATES[shape])))
        ]
        menu = "".join(
            f"<li><a href=/>{word}</a>" for word in generate_text(3, 500 + n).split()
        )
        pages.append(
            LAYOUT_TEMPLATES[shape].format(
                *blocks, menu=menu, noise=generate_text(30, 900 + n)
            )
        )
        articles.append("\n".join(blocks))
    assert extract_main_texts(*pages) == articles


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<article><p> a&nbsp;\n<b>b</b>c &amp;lt; &#x1F600;<br>d<p><p>d</article>",
            "a bc &lt; 😀\nd\nd",
        ),
        (
            "<article><p>See <a href=x>this</a>.<p hidden>no</p><!-- <p>no -->",
            "See this.",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a\nb\nc\nd",
        ),
        ("<div>stray words</div><article></article><footer>x</footer>", ""),
        ("<nav>only a menu</nav>", ""),
        ("plain text, 1 < 2</div>", "plain text, 1 < 2"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<![bogus]><p>&#" + "9" * 5000 + ";", "\ufffd"),
        (
            "<article><p>a<section><h2>Comments</h2><p>Start with #.",
            "a\nComments\nStart with #.",
        ),
        ("<form><h2>Log in</h2><p>Give your name.</form>", ""),
        (
            "<article></article><div id=comments><h2>Say</h2><p>First!<form>Name</form></div>",
            "",
        ),
    ],
    ids=range(11),
)
def test_handles_blocks_entities_and_malformed_markup(html, text):
    assert extract_main_texts(html) == [text]


def test_shared_paragraphs_and_duplicate_articles_are_not_boilerplate():
    def render_page(*blocks):
        advert = generate_text(3, len(blocks))
        return f"<div class=ad>{advert}</div><article><h1>T</h1><p>{'<p>'.join(blocks)}"

    overlapping_pages = [render_page(word, "Shared.") for word in "abc"]
    assert extract_main_texts(*overlapping_pages) == [f"T\n{w}\nShared." for w in "abc"]
    assert extract_main_texts(*[render_page("Same.")] * 4) == ["T\nSame."] * 4
    assert (
        extract_main_texts(*[render_page("Same.", "Again.")] * 9)
        == ["T\nSame.\nAgain."] * 9
    )


@pytest.mark.parametrize("n_copies, n_others", [(3, 6), (10, 20), (27, 3), (12, 1)])
@pytest.mark.parametrize("frame", ["article", "div"])
@pytest.mark.parametrize(
    "inset", ["<blockquote>{}</blockquote><pre>{}</pre>", "<ul><li>{}<li>{}</ul>"]
)
def test_fully_extracts_duplicate_articles_with_different_adverts(
    inset, frame, n_copies, n_others
):
    pages, articles = [], []
    for n, article_id in enumerate([0] * n_copies + list(range(1, n_others + 1))):
        blocks = [
            generate_text(12, 10 * article_id + k)
            for k in range(3 if article_id else 7)
        ]
        body = "<h1>{}</h1><p>{}<p>{}</p>" + (
            "" if article_id else inset + "<p>{}<p>{}</p>"
        )
        advert = f"<div class=ad>{generate_text(6, 900 + n)}</div>"
        pages.append(f"{advert}<{frame}>{body.format(*blocks)}</{frame}>")
        articles.append("\n".join(blocks))
    assert extract_main_texts(*pages) == articles


@pytest.mark.parametrize("n_copies", [3, 40])
def test_fully_extracts_near_duplicates_without_boilerplate(n_copies):
    template = "<article><h1>{}</h1><p>{}<blockquote>{}</blockquote><p>{}<div>Tell a friend</div>"
    article_ids = [0] * n_copies + list(range(1, 7))
    page_blocks = [
        [*(generate_text(12, 10 * article_id + k) for k in range(3)), f"Edition {n}"]
        for n, article_id in enumerate(article_ids)
    ]
    assert extract_main_texts(
        *(template.format(*blocks) for blocks in page_blocks)
    ) == list(map("\n".join, page_blocks))


def test_quote_shared_by_some_articles_is_not_boilerplate():
    page_blocks = [
        [generate_text(5, n), generate_text(20, 100 + n), *["Shared."] * (n < 4)]
        for n in range(12)
    ]
    templates = {
        2: "<article><h1>{}</h1><p>{}",
        3: "<article><h1>{}</h1><p>{}<blockquote>{}",
    }
    pages = [templates[len(blocks)].format(*blocks) for blocks in page_blocks]
    assert extract_main_texts(*pages) == list(map("\n".join, page_blocks))


@pytest.mark.parametrize("n_notices", [6, 11])
@pytest.mark.parametrize("heading", ["h1", "h2"])
def test_pages_sharing_long_notice_are_not_duplicates(heading, n_notices):
    notice = f"<div class=x>{generate_text(300, 999)}</div>"
    page_blocks = [(generate_text(4, n), generate_text(10, 100 + n)) for n in range(12)]
    pages = [
        f"<div><{heading}>{title}</{heading}><p>{text}</div>" + notice * (n < n_notices)
        for n, (title, text) in enumerate(page_blocks)
    ]
    assert extract_main_texts(*pages) == list(map("\n".join, page_blocks))


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)), min_size=1))
def test_preserves_article_text_for_any_alignment(page_fragments):
    pages, expected = [], []
    for page_index, fragments in enumerate(page_fragments):
        words = [f"w{page_index}-{n}" for n in range(fragments.count("{}"))]
        pages.append("<article>" + " ".join(fragments).format(*words))
        expected.append(words)
    assert [text.split() for text in extract_main_texts(*pages)] == expected


def test_splits_large_host_and_preserves_edge_case_rows(spark):
    cases = [
        (f"https://{site}.test/{n}", *make_page(site, n))
        for site in SITE_TEMPLATES
        for n in range(1, 13)
    ]
    cases += [
        (f"HTTP://user@Nameless.test:80/{n}", *make_page("nameless", n))
        for n in range(13, 120)
    ]
    paragraphs = [generate_text(20, n) for n in range(10_000)]
    cases += [
        (None, "<p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
        ("::", None, ""),
        ("", "", ""),
    ]
    cases += [("//odd.test", "<ad-\u2028\u2028x>no</ad-\u2028\u2028x><p>yes", "yes")]
    rows = [(n, *case) for n, case in enumerate(cases)] + [(None, *cases[0])] * 2
    pages_df = spark.createDataFrame([row[:3] for row in rows], PAGES_SCHEMA)
    pages_df = add_conflicting_columns(pages_df, "text", "site", "group")
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    actual = map(tuple, extract_main_text(pages_df, 30).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)

    wrappers = (
        infer_host_wrappers(pages_df, 30).filter("host = 'nameless.test'").collect()
    )
    assert sum(row.n_pages for row in wrappers) == 119
    assert all("<h1>#text</>(<p>#text</>)+" in row.wrapper for row in wrappers)


def test_empty_input_returns_no_texts(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


def test_page_main_text_query_matches_sample_article_elements(spark, sample_dir):
    texts = {
        row.page_id: row.text
        for row in queries.page_main_text(spark, sample_dir).collect()
    }
    for row in queries.read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        lines = [" ".join(unescape(block).split()) for block in blocks if block.strip()]
        assert texts[row.page_id] == "\n".join(lines)
