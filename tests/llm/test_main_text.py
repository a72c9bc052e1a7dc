"""Main text extraction tests using synthetic pages and reader comments, some deliberately malformed."""

import html
import random
import re
from html.parser import HTMLParser

import pyarrow as pa
import pytest

from riskscreen.llm import html_blocks, main_text, queries
from riskscreen.llm.html_blocks import ARTICLE as IN_ARTICLE
from riskscreen.llm.html_blocks import FURNITURE, UNMARKED, extract_text_blocks
from riskscreen.llm.labelled_blocks import SCHEMA, build_labelled_pages
from riskscreen.llm.main_text import Split, extract_main_text, fit_block_tree
from tests.llm.support import (
    create_df,
    preserves_conflicting_columns,
    get_physical_plan,
    read_sample_rows,
    add_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, html string"
FIRST, SECOND = (" ".join([word] * 45) + "." for word in ("first", "second"))
BODY = f"<h1>A title</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"
ARTICLE = f"A title {FIRST} Yes. {SECOND}"
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
COMMENT_HTML = "<p>" + "I disagree. " * 30 + "</p>"

LAYOUTS = {
    "semantic": f"""<head><title>T</title><style>p{{}}</style><script>a="</p>"</script></head><header>Site</header>
        <nav>{NAV_LINKS_HTML}</nav><main><article>{BODY}<div class="share">Share this</div></article><aside>{COMMENT_HTML}</aside>
        <section id="comments"><article>{COMMENT_HTML}</article></section></main><footer>{COMMENT_HTML}</footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookie-notice">{COMMENT_HTML}</div><div id="menu">{NAV_LINKS_HTML}</div>
        <div class="postContent">{BODY}<span class="ad">Buy now</span><form><p>Your name</p></form></div>
        <div class="x">{COMMENT_HTML}</div><div class="sidebar">{COMMENT_HTML}</div>""",
    "no hints": f"<div>{NAV_LINKS_HTML}</div><div>Buy soap here now</div><div>{BODY}</div><div>{NAV_LINKS_HTML}</div><div>(c) Site</div>",
    "inside a form": f"<form><nav>{NAV_LINKS_HTML}</nav><div id='content'>{BODY}<p hidden>No</div><button>Go</button></form>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(build_labelled_pages(spark))


def extract_texts(spark, tree, pages):
    return [
        row.text
        for row in extract_main_text(
            create_df(spark, enumerate(pages), PAGE_SCHEMA), tree
        ).collect()
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(spark, tree, layout):
    assert extract_texts(spark, tree, [LAYOUTS[layout]]) == [ARTICLE]


def test_blocks_have_decoded_text_word_counts_and_link_density():
    page = (
        "<p> un<b>bro</b>ken\n&amp;lt;&#233;&nbsp;<a href=x>two words</a><!-- <p>no -->"
    )
    page += "<div>a<br>b < c</div>AT&T<a hr"
    expected = [("unbroken &lt;é two words", 4, 0.5), ("a b < c", 4, 0), ("AT&T", 1, 0)]
    assert [block[:3] for block in extract_text_blocks(page)] == expected


def test_parser_handles_malformed_markup():
    fragments = "< > </ <! <![ ]]> <? <!-- --> & &# ; ' \" = / p li td tr a svg script x".split()
    fragments += "<p> </p> <li> <td> <b> <form>".split()
    rng = random.Random(18)
    for _ in range(5000):
        assert all(
            block.text
            for block in extract_text_blocks(
                "".join(rng.choices([*fragments, " "], k=30))
            )
        )
    assert (
        extract_text_blocks("&#" + "9" * 5000 + ";&#00000000065;")[0].text == "\ufffdA"
    )


def test_well_formed_tags_do_not_fall_back_to_stdlib_parser(monkeypatch):
    monkeypatch.delattr(HTMLParser, "parse_starttag")
    monkeypatch.delattr(HTMLParser, "parse_endtag")
    page = """<DIV Class="&#97;d" title='a>b'>one<br/>two <a\nhref=/x/>three</a><b hidden >no</b></div>"""
    assert extract_text_blocks(page) == [("one two three", 3, 1 / 3, FURNITURE, "div")]


def test_blocks_match_stdlib_parser_on_random_markup(monkeypatch):
    tags = "p DIV li a b br nav main script style title x-y o:p".split()
    attributes = [
        " class=ad",
        ' ID="&#97;d"',
        " href='a>b'",
        " hidden",
        " href=/",
        " role = main",
        "\xa0id=ad",
        ' a="',
    ]
    other_fragments = [
        "word",
        " ",
        "&amp",
        ";",
        "&#32;",
        "<",
        '"',
        "<!-- ",
        "-->",
        "<?x>",
        "\0",
    ]
    rng = random.Random(5)

    def generate_fragment():
        tag = rng.choice(tags)
        tag_end = rng.choice([">", ">", ">", "/>", " />", "/ >", ""])
        start_tag = (
            f"<{tag}{''.join(rng.choices(attributes, k=rng.randrange(3)))}{tag_end}"
        )
        return rng.choice(
            [start_tag, f"</{tag}{tag_end}", "word", rng.choice(other_fragments)]
        )

    pages = ["".join(generate_fragment() for _ in range(20)) for _ in range(3000)]
    actual = [extract_text_blocks(page) for page in pages]
    monkeypatch.setattr(
        html_blocks._BlockParser, "parse_starttag", HTMLParser.parse_starttag
    )
    assert actual == [extract_text_blocks(page) for page in pages]


def test_class_and_id_are_tokenized_only_when_they_can_affect_zone(monkeypatch):
    tokenized_values = []
    original_name_words = html_blocks._name_words
    monkeypatch.setattr(
        html_blocks,
        "_name_words",
        lambda attrs: tokenized_values.extend(attrs.values())
        or original_name_words(attrs),
    )
    page = "<nav class=post><p id=story>a</p><main>b</main></nav><h1 class=ad><a href=x>c</a></h1>"
    page += "<div class='has-sidebar post'>d<p id=mainMenu>e</div><p class>f"
    expected_zones = [FURNITURE, IN_ARTICLE, UNMARKED, IN_ARTICLE, FURNITURE, UNMARKED]
    assert [block.zone for block in extract_text_blocks(page)] == expected_zones
    assert tokenized_values == ["has-sidebar post", "mainMenu", ""]


def test_blocks_are_returned_in_batches_of_bounded_size():
    pages = ["", *(f"<p>{i}<p>{FIRST * 20}" for i in range(1000)), "<br>"]
    batches = list(main_text._parse_html_batches(iter([pa.array(pages)])))
    assert (
        len(batches) < 20
        and max(batch.nbytes for batch in batches) < 2 * main_text.SLICE_BYTES
    )
    actual = [
        [tuple(block.values()) for block in page]
        for batch in batches
        for page in batch.to_pylist()
    ]
    assert actual == [extract_text_blocks(page) for page in pages]


def test_tree_learns_adjacent_block_features_from_custom_training_data(spark):
    def build_page(densities):
        density_pairs = zip(densities, [0, *densities])
        shared_features = {"words": 5, "zone": 0, "tag": "p"}
        return (
            [
                shared_features | {"link_density": current, "is_main": previous == 1}
                for current, previous in density_pairs
            ],
        )

    tree = fit_block_tree(
        create_df(
            spark, map(build_page, [(0, 1, 0, 0), (1, 1, 0, 1), (0, 0, 1, 1)]), SCHEMA
        )
    )
    assert tree == ("previous_link_density", 0.5, False, True)


def test_computes_only_features_used_by_tree(spark):
    rows = [(1, "<p>one<p>two words<p>three<p>and four"), (2, None), (2, "<p>alone")]
    pages = create_df(spark, rows, PAGE_SCHEMA)
    extracted_df = extract_main_text(pages, Split("next_words", 1.5, False, True))
    assert [row.text for row in extracted_df.collect()] == ["one three", "", ""]
    assert "link_density" not in get_physical_plan(
        extracted_df
    ) and "blockquote" not in get_physical_plan(extracted_df)
    assert [
        extract_texts(spark, leaf, ["<p>a<p>b", None]) for leaf in (True, False)
    ] == [["a b", ""], ["", ""]]


def test_handles_edge_case_rows(spark, tree):
    long_page = "<article>" + "<div><p><b>word<br>" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (4, long_page),
        (None, FIRST),
        (None, FIRST),
    ]
    extracted_rows = extract_main_text(
        add_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA), "text"), tree
    ).collect()
    assert [row.text for row in extracted_rows] == [
        "",
        "",
        "",
        " ".join(["word"] * 30_000),
        FIRST,
        FIRST,
    ]
    assert (
        preserves_conflicting_columns(extracted_rows)
        and extract_texts(spark, tree, []) == []
    )


def test_query_extracts_articles_from_unseen_pages(spark, larger_sample_dir):
    expected = []
    for page in read_sample_rows(larger_sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = queries.page_texts(spark, larger_sample_dir)
    assert sorted(result_df.collect()) == sorted(
        expected
    ) and "Exchange" not in get_physical_plan(result_df)
