"""Hand-labelled training data for the default main-text classifier.

The pages are synthetic and based on common layouts. Each line is one block, in page order: its
main-text label, word count, link density, enclosing-element flags and a description.
"""

from __future__ import annotations

import random

from jobtide.llm.html_blocks import FEATURES, Block, describe

LabelledPage = list[tuple[Block, bool]]

_NUM_VARIANTS = 12

_PAGES = """
    drop   2 1.0 furniture          site name
    drop   1 1.0 furniture          menu entry
    drop  38 0.1 furniture          cookie notice
    drop  14 0.0 -                  unmarked advert
    keep   9 0.0 article,heading    headline
    keep  64 0.0 article            lead
    keep   2 0.0 article            short remark
    drop  22 0.0 article,furniture  advert between paragraphs
    keep  41 0.2 article            paragraph with links
    keep   1 0.0 article            last word
    drop   3 1.0 article,furniture  share buttons
    drop  75 0.0 -                  unmarked reader comment
    drop  52 0.0 -                  unmarked reader comment
    drop  12 0.0 furniture          copyright

    drop   1 1.0 -                  unmarked menu entry
    drop   4 0.0 heading            motto
    keep   1 0.0 content,heading    title of a recipe
    keep   3 0.0 content            ingredient
    keep   2 0.0 content            ingredient
    keep   4 0.6 content            ingredient with a link
    keep  18 0.0 content            step
    keep   5 1.0 content            cited source
    keep  25 0.0 content            step
    keep   7 0.0 content            step
    drop   6 1.0 content            unmarked link to another recipe
    drop   5 1.0 content            unmarked link to another recipe
    drop   8 1.0 content            unmarked link to another recipe
    drop   2 0.0 content,furniture,heading  title of the comments
    drop  96 0.0 content,furniture  reader comment
    drop  31 0.0 content,furniture  reader comment

    drop   1 1.0 furniture          menu entry
    drop  58 0.0 furniture          long advert
    keep   3 1.0 article,heading    headline that links to itself
    keep  12 0.0 article            only paragraph
    drop  44 0.0 furniture          about the author
    drop  27 0.0 -                  unmarked disclaimer

    drop   2 1.0 furniture          breadcrumb
    keep   4 1.0 article,heading    headline with an anchor
    keep 120 0.1 article            paragraph
    keep   2 0.0 article,heading    subheading
    keep   1 0.0 article            table cell
    keep   1 0.0 article            table cell
    keep  33 0.5 article            paragraph full of references
    keep  16 0.7 article            sentence that is mostly a link
    keep   9 0.0 article            quotation
    drop   1 1.0 article            tag
    drop   2 1.0 article            tag
    drop   4 0.9 article            next and previous page
    drop   3 0.0 furniture,heading  title of the sidebar
    drop  19 0.0 furniture          newsletter form

    drop   2 1.0 furniture,heading  site name that links home
    drop  20 0.0 furniture          notice
    drop   2 1.0 furniture          accept
    drop  24 0.0 -                  unmarked advert
    drop   3 1.0 -                  its link
    keep   6 1.0 article,heading    headline that links to itself
    keep  55 0.0 article            paragraph
    keep   1 1.0 article            address on a line of its own
    keep  28 0.0 article            paragraph
    keep   2 1.0 article,heading    subheading with an anchor
    keep   3 0.0 article            short paragraph
    keep  11 0.9 article            sentence that is nearly all link
    keep  19 0.0 article            paragraph
    drop   5 1.0 furniture,heading  title of a teaser
    drop  26 0.0 furniture          teaser
    drop   2 1.0 furniture          read more
    drop  17 0.0 furniture          teaser
    drop   7 1.0 heading            unmarked title of a teaser
    drop  30 0.0 -                  unmarked teaser
    drop   4 1.0 heading            unmarked title of a teaser
    drop  16 0.0 -                  unmarked teaser

    drop   1 1.0 -                  menu entry on a page without any marks
    drop   2 1.0 -                  menu entry
    drop   5 0.0 -                  today's date
    drop   6 0.8 -                  breadcrumb
    keep   7 0.0 heading            headline
    keep  58 0.0 -                  paragraph
    keep   4 0.0 -                  short paragraph
    keep  36 0.2 -                  paragraph with links
    keep   3 0.0 heading            subheading
    keep  21 0.0 -                  paragraph
    keep   9 0.0 -                  closing sentence
    drop   3 1.0 -                  back to the top
    drop   2 0.0 heading            title of a list of links
    drop   7 1.0 -                  other story
    drop  24 0.7 -                  teaser
    drop  10 0.0 -                  copyright

    drop   3 0.0 -                  site name
    drop   6 0.0 -                  motto
    drop   9 0.9 -                  menu on one line
    keep  17 0.0 -                  opening sentence
    keep  83 0.1 -                  paragraph
    keep   6 0.0 -                  list item
    keep   5 0.0 -                  list item
    keep  47 0.3 -                  paragraph with many links
    drop  12 0.6 -                  filed under
    drop   4 0.0 -                  visitor counter
    drop   8 0.2 -                  imprint

    keep   2 0.0 heading            title of a bare page
    keep  28 0.0 -                  paragraph
    keep   1 0.0 -                  signature

    drop  11 0.0 -                  welcome line
    drop   2 1.0 -                  login
    keep   5 0.0 -                  title in bold
    keep 140 0.0 -                  paragraph
    drop   5 1.0 -                  contact
    drop  13 0.1 -                  legal line

    drop   4 0.9 -                  links above the text
    keep   3 0.0 heading            title of a note
    keep  30 0.0 -                  paragraph
    keep   2 0.0 -                  exclamation
    keep  44 0.0 -                  paragraph
    drop   3 0.9 -                  links below the text
    drop   3 0.0 -                  copyright

    keep  90 0.0 -                  paragraph
    drop   2 1.0 -                  print this page
    keep  70 0.0 -                  paragraph
    drop   1 1.0 -                  home

    keep  15 0.0 -                  a page that is one sentence

    keep   3 0.0 -                  a page that is a few words

    keep   6 0.0 -                  a page of three short lines
    keep   9 0.0 -                  second line
    keep   5 0.0 -                  third line

    keep   8 0.0 -                  a page that is one short line
"""


def _make_filler_text(word_count: int) -> str:
    return " ".join(["word"] * word_count)


def _parse_labelled_block(line: str) -> tuple[Block, bool]:
    label, word_count, link_density, flags = line.split()[:4]
    level = 2 if "article" in flags else int("content" in flags)
    text = _make_filler_text(int(word_count))
    block = Block(
        text, float(link_density), "heading" in flags, level, int("furniture" in flags)
    )
    return block, label == "keep"


def _randomize_block_lengths(page: LabelledPage, rng: random.Random) -> LabelledPage:
    def resize_block(block: Block) -> Block:
        max_words = 10 if block.link_density > 0.75 else 200
        return block._replace(text=_make_filler_text(round(max_words ** rng.random())))

    return [(resize_block(block), is_main) for block, is_main in page]


def build_labelled_pages() -> list[LabelledPage]:
    """Build the training pages, each a list of blocks paired with their main-text labels.

    On pages with content markers, the labels are independent of block length. These pages are
    augmented with random-length variants so the tree doesn't overfit to the few lengths in the data.
    """
    pages = [
        list(map(_parse_labelled_block, page.splitlines()))
        for page in _PAGES.strip().split("\n\n")
    ]
    pages_with_markers = [
        page for page in pages if any(block.content_level for block, _ in page)
    ]
    rng = random.Random(0)
    variants = [
        _randomize_block_lengths(page, rng)
        for page in pages_with_markers * _NUM_VARIANTS
    ]
    in_content_index = FEATURES.index("in_content")
    return pages + [
        page for page in variants if describe([b for b, _ in page])[0, in_content_index]
    ]
