"""Test wrapper inference and article extraction on synthetic sites."""

import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlog.llm import main_text
from pitchlog.llm.html_tokens import LINK_TEXT, TEXT, tokenize
from pitchlog.llm.main_text import extract_main_text
from pitchlog.llm.queries import page_main_texts
from pitchlog.llm.wrappers import infer_wrapper
from tests.llm.support import (
    LONG_TEXT,
    to_multiset,
    generate_random_words,
    with_clashing_columns,
)
from tests.support.compare import read_table_rows

SITE_TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><div class="cookie-notice">{noise}</div>
        <main><article class="post comments-open"><header><h1>{title}</h1></header>{body}
        <div class=ad-slot>{noise}</div><section id="comments">{comments}</section></article>
        <aside>{noise}</aside></main><form><label>{noise}</label></form><footer>{noise}</footer>""",
    "classes": """<div class="page has-sidebar"><div id=menu>{menu}</div><div class="story-{number}"><h2>{title}</h2>
        {body}<div class=tell>Tell a friend about this story</div></div><div class=sidebar>{noise}</div>
        <div class=comment-list>{comments}</div></div>""",
    "bare": """<div>{menu}</div><div>{legal}</div><div><h1>{title}</h1>{body}</div><div>Imprint {number}</div>""",
    "opaque": """<div class=a>{menu}</div><div class=b><div class=c><h1>{title}</h1></div><div class=d>{body}</div>
        </div><div class=e>{comments}</div><div class=f>{legal}</div>""",
    "framed": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{legal}</table></form>""",
}


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def generate_page(rng: random.Random, template: str) -> tuple[str, str]:
    def generate_text(word_count: int) -> str:
        return " ".join(generate_random_words(rng, word_count))

    title = generate_text(4)
    paragraphs = [generate_text(rng.randint(25, 60)) for _ in range(rng.randint(2, 6))]
    paragraph_templates = [
        "<p>{}</p>",
        "<p>{}</p>",
        "<P><b>{}",
        "<blockquote>{}</blockquote>",
        "<ul><li>{}</ul>",
    ]
    page = template.format(
        title=title,
        body="".join(
            rng.choice(paragraph_templates).format(paragraph)
            for paragraph in paragraphs
        ),
        menu="".join(
            f'<li><a href="/x">{generate_text(2)}</a></li>'
            for _ in range(rng.randint(2, 5))
        ),
        comments="".join(
            f"<div><h4>{generate_text(1)}</h4><p>{generate_text(40)}</p></div>"
            for _ in range(rng.randrange(6))
        ),
        noise=generate_text(30),
        legal="The same long legal text. " * 90,
        number=rng.randrange(999),
    )
    return page, " ".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("samples", "wrapper"),
    [
        (["<h1>Shop</h1><p>a</p>", "<h1>Shop</h1><p>b</p>"], "<h1>Shop</><p>#text</>"),
        (["<h1>Shop</h1><p>a</p>", "<p>a</p>"], "(<h1>Shop</>)?<p>a</>"),
        (
            ["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>", "<ul></ul>"],
            "<ul>(<li>#text</>)*</>",
        ),
        (["<dt>k<dd>a", "<dt>k<dd>b<dt>k<dd>c"], "(<dt>k</><dd>#text</>)+"),
        (
            ["<h2>t</h2><p>a", "<h2>t</h2><p>b<p>c<h2>t</h2><p>d"],
            "(<h2>t</>(<p>#text</>)+)+",
        ),
    ],
)
def test_infers_slots_optionals_and_repeats_from_mismatches(samples, wrapper):
    assert str(infer_wrapper(map(tokenize, samples))) == wrapper


HTML_FRAGMENTS = st.lists(
    st.sampled_from("<p> </p> <div> </div> <li> <h2> </h2> <br> a b < <!--".split())
)


@settings(deadline=None, max_examples=300)
@given(samples=st.lists(HTML_FRAGMENTS.map("".join), min_size=1, max_size=6))
def test_wrapper_contains_each_text_token_exactly_once(samples):
    token_streams = [tokenize(sample) for sample in samples]
    block_positions = sorted(
        block[:2]
        for term in infer_wrapper(token_streams).walk()
        for block in term.blocks
    )
    indexed_tokens = (
        (page, position, token)
        for page, tokens in enumerate(token_streams)
        for position, token in enumerate(tokens)
    )
    assert block_positions == [
        (page, position)
        for page, position, token in indexed_tokens
        if token[0] in (TEXT, LINK_TEXT)
    ]


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_articles_from_site_split_across_batches(
    spark, site, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(main_text, "LOT_PAGES", 20)
    rng = random.Random(site)
    generated_pages = [generate_page(rng, SITE_TEMPLATES[site]) for _ in range(50)]
    generated_pages += generated_pages[:1] * 25
    rows = [
        (page_id, f"https://{site}.example/{page_id}", page)
        for page_id, (page, _) in enumerate(generated_pages)
    ]
    actual = extract_main_text(pages(spark, rows)).orderBy("page_id").collect()
    assert [row.text for row in actual] == [text for _, text in generated_pages]


def test_edge_case_pages(spark):
    messy_html = """<title>x</title><script>if (a<b) w("</p>")</script><style>p{}</style><!-- <p>x</p> -->
        <p title="a>b">fi<i>sh</i> &amp;&#32;chips&nbsp;\n&lt;p&gt;<br>1 < 2</p><p hidden>x</p><p>cut <a href=y>off"""
    article, text = generate_page(random.Random(1), SITE_TEMPLATES["semantic"])
    cases = [
        (1, None, None, ""),
        (2, "", "", ""),
        (3, "https://a.example", messy_html, "fish & chips <p> 1 < 2 cut off"),
        (3, "https://a.example", messy_html, "fish & chips <p> 1 < 2 cut off"),
        (None, "no host", "plain text", "plain text"),
        (4, "https://b.example", "<nav>menu only</nav>", ""),
        (5, "https://c.example", article, text),
        (6, "https://d.example", "<div>" * 5000 + "deep", "deep"),
        (
            7,
            "https://e.example",
            "<article><p>" + LONG_TEXT.replace(" de", "<p>de"),
            LONG_TEXT,
        ),
        (8, "https://e.example", "<article><p>short", "short"),
    ]
    actual = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert to_multiset(actual, "page_id", "url", "text") == Counter(
        (*case[:2], case[3]) for case in cases
    )
    assert extract_main_text(pages(spark, [])).collect() == []


def test_repeated_article_with_varying_ads_is_not_treated_as_boilerplate(spark):
    template = "<div class=ad>{0}</div><div>{0}</div><article><h1>Same</h1><p>story</p></article>"
    rows = [
        (page_id, "https://a.example", template.format("buy " * page_id))
        for page_id in range(9)
    ]
    assert to_multiset(extract_main_text(pages(spark, rows)), "text") == {
        ("Same story",): 9
    }


def test_sample_pages(spark, large_dir):
    expected = Counter()
    for row in read_table_rows(large_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        expected[row["page_id"], row["url"], text, len(text)] += 1
    assert (
        to_multiset(
            page_main_texts(spark, large_dir), "page_id", "url", "text", "n_chars"
        )
        == expected
    )
