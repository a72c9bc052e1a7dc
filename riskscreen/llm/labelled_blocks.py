"""A small labelled training set for the default block classifier.

Pages are synthetic, hand-labelled sequences of typical ``(tag, words, link density)`` blocks. Every article is
combined with every page layout, once for each level of semantic markup found on real pages. Paragraphs are
shuffled so that the tree cannot overfit to particular neighbouring blocks.
"""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from riskscreen.llm.html_blocks import ARTICLE, FURNITURE, UNMARKED
from riskscreen.operators.relational import create_local_df

SCHEMA = "blocks array<struct<words: int, link_density: double, zone: int, tag: string, is_main: boolean>>"

ARTICLES = {
    "report": [
        ("h1", 9, 0),
        ("p", 48, 0),
        ("p", 63, 0.05),
        ("p", 7, 0),
        ("p", 35, 0.1),
        ("p", 22, 0),
    ],
    "essay": [
        ("h1", 4, 0),
        ("p", 160, 0),
        ("h2", 3, 0),
        ("p", 95, 0.02),
        ("blockquote", 18, 0),
        ("p", 2, 0),
    ],
    "guide": [
        ("h2", 6, 0),
        ("p", 30, 0),
        ("li", 4, 0),
        ("li", 2, 0),
        ("li", 11, 0),
        ("pre", 14, 0),
        ("p", 41, 0.2),
    ],
    "dialogue": [
        ("h1", 2, 0),
        ("p", 3, 0),
        ("p", 1, 0),
        ("p", 12, 0),
        ("p", 5, 0),
        ("p", 19, 0),
        ("p", 9, 0),
    ],
    "lexicon entry": [
        ("h1", 1, 0),
        ("p", 55, 0.3),
        ("p", 16, 0.38),
        ("td", 2, 0),
        ("td", 1, 0),
        ("p", 70, 0.25),
    ],
    "note": [("h1", 5, 0), ("p", 6, 0)],
    "bare paragraph": [("p", 26, 0)],
    "unstructured": [
        ("div", 85, 0),
        ("div", 9, 0),
        ("div", 44, 0.05),
        ("div", 24, 0),
        ("div", 130, 0),
    ],
}

MENU = [("li", 1, 1), ("li", 2, 1), ("li", 1, 1)]
LINK_BAR = [("div", 9, 0.55)]
BREADCRUMB = [("p", 5, 0.6)]
SITE_NAME = [("div", 3, 0)]
ADVERT = [("div", 11, 0)]
COOKIE_NOTICE = [("div", 21, 0.1)]
TEASERS = [("h3", 2, 0), ("li", 8, 1), ("p", 12, 0.75), ("h3", 7, 1)]
IMPRINT = [("div", 14, 0.15), ("div", 6, 0)]

# Boilerplate blocks before and after the article.
PAGE_LAYOUTS = (
    (MENU + ADVERT, IMPRINT),
    (COOKIE_NOTICE + SITE_NAME + MENU + BREADCRUMB, ADVERT + TEASERS + IMPRINT),
    (SITE_NAME + LINK_BAR, TEASERS + LINK_BAR + COOKIE_NOTICE),
    (MENU + ADVERT + SITE_NAME, MENU + SITE_NAME),
    (MENU, ADVERT + MENU),
    ([], []),
)

# Blocks that can only be classified correctly from markup: comments and sidebar text, and links within an article.
BOILERPLATE_PROSE = [
    ("h2", 2, 0),
    ("p", 38, 0),
    ("div", 72, 0),
    ("p", 8, 0),
    ("p", 140, 0),
    ("h1", 3, 0),
    ("li", 17, 0),
]
IN_ARTICLE_BOILERPLATE = [
    ("p", 4, 1),
    ("div", 5, 0),
    ("li", 6, 0.7),
    ("p", 20, 0.6),
    ("div", 13, 0),
]

# Pairs of (article zone, surrounding layout zone).
ZONE_COMBINATIONS = (
    (ARTICLE, FURNITURE),
    (ARTICLE, UNMARKED),
    (UNMARKED, FURNITURE),
    (UNMARKED, UNMARKED),
)


def _label_blocks(blocks: list[tuple], zone: int, is_main: bool) -> list[dict]:
    return [
        dict(zip(("tag", "words", "link_density"), block), zone=zone, is_main=is_main)
        for block in blocks
    ]


def build_labelled_pages(spark: SparkSession) -> DataFrame:
    """Build the training set, with one row of labelled ``blocks`` per page."""
    pages, rng = [], random.Random(0)
    for (first_block, *body), (before, after), (article_zone, layout_zone) in product(
        ARTICLES.values(), PAGE_LAYOUTS, ZONE_COMBINATIONS
    ):
        if article_zone == ARTICLE and len(body) > 5:
            body += IN_ARTICLE_BOILERPLATE
        if after and (article_zone, layout_zone) != (UNMARKED, UNMARKED):
            after = rng.sample(
                BOILERPLATE_PROSE + after, len(BOILERPLATE_PROSE + after)
            )
        article = [first_block, *rng.sample(body, len(body))]
        sections = (
            _label_blocks(before, layout_zone, False),
            _label_blocks(article, article_zone, True),
            _label_blocks(after, layout_zone, False),
        )
        pages.append({"blocks": [block for section in sections for block in section]})
    return create_local_df(spark, pages, SCHEMA)
