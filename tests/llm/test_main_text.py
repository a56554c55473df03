"""Test wrapper inference and article extraction. All pages here are synthetic."""

import html
import random
import re

import pytest

from lossbook.llm import main_text
from lossbook.llm.article import ArticleReader
from lossbook.llm.main_text import (
    dump_wrapper,
    extract_main_text,
    infer_wrappers,
    load_wrapper,
)
from lossbook.llm.queries import page_main_text
from lossbook.llm.wrappers import convert_to_wrapper, generalise, parse_page
from tests.llm.corpora import prose, read_parquet_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def fit_page_wrapper(*pages):
    wrapper, *others = (convert_to_wrapper(parse_page(page)) for page in pages)
    for other in others:
        generalise(wrapper, other)
    return wrapper


def extract_articles(*pages):
    reader = ArticleReader(fit_page_wrapper(*pages))
    return [reader.read(parse_page(page)) for page in pages]


def line(seed, n_words):
    return " ".join(prose(seed, n_words).split())


def unhinted_page(n, named=True):
    """Return a page with no semantic tag or class hints, and its expected article text."""
    rng = random.Random(n)
    blocks = [line(f"{n} {k}", 6 if k == 0 else 30) for k in range(rng.randint(2, 6))]

    def make_div(css_class, content):
        return (
            f'<div class="{css_class}">{content}</div>'
            if named
            else f"<div>{content}</div>"
        )

    comments = [
        make_div("q7", f"<h4>{line(n + k, 2)}</h4><p>{line(f'{n} r{k}', 45)}</p>")
        for k in range(rng.randint(0, 9))
    ]
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    parts = [
        make_div("q1", "".join(f'<a href="/{k}">Section {k}</a> ' for k in range(5))),
        make_div("q2", line("terms", 300)) if n % 3 == 0 else "",
        make_div(
            "q3", f"<h1>{blocks[0]}</h1>{paragraphs}<p>Tell your friends about us.</p>"
        ),
        make_div("q6", "".join(comments)),
        make_div("q8", f"<h3>Elsewhere</h3><ul><li>{line(f'{n} side', 25)}</ul>"),
        make_div("q9", f"Page {n} of a made-up site"),
    ]
    return f"<html><body>{''.join(parts)}</body></html>", "\n".join(blocks)


@pytest.mark.parametrize(
    ("pages", "pattern"),
    [
        (["<h1>A</h1><p>x</p>", "<h1>A</h1><p>y</p>"], "<h1>#fixed</h1><p>#text</p>"),
        (["<h1>A</h1><p>x</p>", "<p>y</p>"], "(<h1>#text</h1>)?<p>#text</p>"),
        (["<p>y</p>", "<h1>A</h1><p>x</p>"], "(<h1>#text</h1>)?<p>#text</p>"),
        (
            ["<ul><li>a</ul>", "<ul><li>b<li>c</ul>", "<ul></ul>"],
            "<ul>(<li>#text</li>)*</ul>",
        ),
        (
            ["<div>a</div><div>b</div>", "<div>c</div><div>b</div>"],
            "<div>#text</div><div>#fixed</div>",
        ),
        (
            ["<div>a</div><div>b</div>", "<div>c</div><div>d</div><div>e</div>"],
            "(<div>#text</div>)+",
        ),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"],
            "((<dt>#text</dt>)?(<dd>#text</dd>)?)+",
        ),
    ],
)
def test_mismatches_generalise_to_text_fields_optionals_and_repetitions(pages, pattern):
    assert fit_page_wrapper(*pages).pattern() == pattern


@pytest.mark.parametrize("seed", range(40))
def test_wrapper_regex_matches_all_training_pages(seed):
    rng = random.Random(seed)

    def generate_markup(depth):
        tags = rng.choices(
            ["div", "div", "section", "blockquote"], k=rng.randint(0, 3) * (depth > 0)
        )
        return "".join(
            f"<{tag}>{generate_markup(depth - 1)}</{tag}>" for tag in tags
        ) or rng.choice(["", "x"])

    pages = [generate_markup(2) for _ in range(4)]
    merged = fit_page_wrapper(*pages[:2])
    generalise(merged, fit_page_wrapper(*pages[2:]))
    for wrapper in (fit_page_wrapper(*pages), merged):
        regex = re.sub("#text|#fixed", "x", wrapper.pattern())
        assert "|" not in regex
        assert all(re.fullmatch(regex, page) for page in pages)


@pytest.mark.parametrize("named", [True, False])
def test_excludes_boilerplate_and_comments_without_semantic_hints(named):
    pages, expected = zip(*(unhinted_page(n, named) for n in range(30)))
    assert extract_articles(*pages) == list(expected)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text", "plain text"),
        (
            "<p>a &amp; b&nbsp;&#233;\n <b>bo</b>ld<p>1 < 2 &lt;p&gt;",
            "a & b é bold\n1 < 2 <p>",
        ),
        (
            '<script>"</p>"</script><!-- <p>no --><p title="a>b">x<br>y<style>p{}',
            "x\ny",
        ),
        ("<nav>menu</nav><footer>legal</footer><form><button>Go</button></form>", ""),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>all in a form</p></div></form>",
            "T\nall in a form",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>T</h1></header>"
            "<div class=text><p>one<div class=ad-slot>buy</div><h2>H</h2><ul><li>i<li>j</ul>"
            "<p hidden>no</p><p>two</p><table><tr><td>c<td>d</table></div>"
            "<div id=comments><p>a long, long remark</div></article>",
            "T\none\nH\ni\nj\ntwo\nc\nd",
        ),
        (
            "<h1>T</h1><div class=s><h2>A</h2><p>aa</div><div class=s><h2>B</h2><p>bb</div>",
            "T\nA\naa\nB\nbb",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<svg><a " * 5000, ""),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(10),
)
def test_extracts_text_from_single_page(page, text):
    assert extract_articles(page) == [text]


def test_extracts_article_from_duplicate_pages():
    page = "<div class=a>Welcome</div><div class=b><h1>T</h1><p>first part<p>second part</div>"
    assert extract_articles(*[page] * 6) == ["T\nfirst part\nsecond part"] * 6


def test_host_without_template_has_bounded_wrappers_covering_all_pages():
    pages = [f"<div class=k{n}x><p>story {n}</p></div>" for n in range(1000)]
    wrappers = main_text._merged(convert_to_wrapper(parse_page(page)) for page in pages)
    assert all(
        len(list(wrapper.walk())) < main_text.MAX_WRAPPER_TERMS + 10
        for wrapper in wrappers
    )
    assert sum(wrapper.pages for wrapper in wrappers) == len(pages)
    serialized = next(main_text._serialize_wrappers(("host", w) for w in wrappers))[
        "wrapper"
    ].to_pylist()
    assert [main_text._extract_article(pages[n], serialized) for n in (0, 999)] == [
        "story 0",
        "story 999",
    ]


def test_removes_boilerplate_from_all_layouts_when_wrapper_reaches_size_limit(spark):
    menu = "".join(
        f"<div class=k{n}x>item</div>" for n in range(main_text.MAX_WRAPPER_TERMS // 2)
    )
    layouts = [f"<nav>{menu}</nav><div class=wide>", "<div class=narrow>"]
    articles = [f"{line(n, 40)}\n{line(-n - 1, 40)}" for n in range(12)]
    bodies = [article.replace("\n", "<p>Subscribe today.<p>") for article in articles]
    rows = [
        (n, "//site.example", f"{layouts[n % 2]}<p>{body}")
        for n, body in enumerate(bodies)
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2)
    wrappers_df = infer_wrappers(pages_df)
    assert sum(load_wrapper(row.wrapper).pages for row in wrappers_df.collect()) == len(
        rows
    )
    assert [
        row.text for row in sorted(extract_main_text(pages_df, wrappers_df).collect())
    ] == articles


def test_extracts_short_article_from_unseen_layout_with_known_boilerplate():
    menu = f"<nav>{line('menu', 200)}</nav>"
    train_pages = [f"{menu}<div class=old><p>{line(n, 40)}</p></div>" for n in range(5)]
    redesigned_page = (
        f"{menu}<div class=new><h1>Brief</h1><p>Only a few words.</p></div>"
    )
    serialized = dump_wrapper(fit_page_wrapper(*train_pages))
    assert (
        main_text._extract_article(redesigned_page, [serialized])
        == "Brief\nOnly a few words."
    )


def test_wrapper_round_trip_preserves_bytes_and_extracted_text():
    pages, expected = zip(*map(unhinted_page, range(12)))
    serialized = dump_wrapper(fit_page_wrapper(*pages))
    assert dump_wrapper(load_wrapper(serialized)) == serialized
    reader = ArticleReader(load_wrapper(serialized))
    assert [reader.read(parse_page(page)) for page in pages] == list(expected)


def test_handles_edge_case_rows_and_merges_wrappers_across_tasks(spark):
    paragraphs = [f"paragraph {n}" for n in range(20_000)]
    cases = [
        (n, f"https://Site.example:80/{n}", *unhinted_page(n)) for n in range(24)
    ] + [
        (30, "https://site.example/none", None, ""),
        (31, "https://site.example/empty", "", ""),
        (None, None, "<p>no host</p>", "no host"),
        *[(32, "not a url", "<p>twice</p>", "twice")] * 2,
        (
            33,
            "http://long.example",
            "<p>" + "<p>".join(paragraphs),
            "\n".join(paragraphs),
        ),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA)
    )
    wrappers_df = infer_wrappers(pages_df)
    page_counts = {
        host: load_wrapper(wrapper).pages for host, wrapper in wrappers_df.collect()
    }
    assert page_counts == {"site.example": 25, "long.example": 1}
    result = extract_main_text(pages_df, wrappers_df).collect()
    assert [tuple(row) for row in result] == [
        (n, url, text) for n, url, _, text in cases
    ]


def test_empty_input(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


def test_sample_page_text_matches_article_element(spark, sample_dir, as_if_large):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_parquet_rows(sample_dir, "pages")
    }
    result = page_main_text(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in result} == expected
    assert all(row.n_chars == len(row.text) for row in result)
