"""Extract links and text from HTML using regular expressions, so pages never leave the JVM.

The patterns consume a page token by token without backtracking. They run in linear time and
skip tag-like text inside comments, scripts and quoted attributes.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.binding import bind
from jobtide.functions.entities import decode_entities
from jobtide.functions.text import trim

# Token patterns omit the leading "<" so that searches can start with that single literal, which
# the regex engine finds much faster than the start of an alternation.
_NAME = r"[A-Za-z][^\s/>]*+"
_NAME_END = r"(?![^\s/>])"
_VALUE = r"""(?>"[^"]*"?|'[^']*'?|[^\s>]*)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_TAG_REST = rf"[^>=]*+(?>>|(?:=\s*{_VALUE}[^>=]*)*+>?)"
_TAG = rf"/?+[A-Za-z]{_TAG_REST}"
_TEXT = r"[^<]+|<(?![A-Za-z/!?])"


def _raw_element_pattern(tag_name: str) -> str:
    end_tag = rf"/(?i:{tag_name}){_NAME_END}"
    return rf"(?i:{tag_name}){_NAME_END}{_TAG_REST}(?:[^<]+|<(?!{end_tag}))*+[^>]*>?"


# Comments, scripts, styles, the doctype and other declarations count as neither text nor elements.
_COMMENT = r"!--(?>-?>|(?:[^-]+|-(?!->))*+(?:-->)?)"
_DECLARATION = r"(?:[!?]|/(?![A-Za-z]))[^>]*>?"
_TOKEN = f"(?>{_raw_element_pattern('script')}|{_raw_element_pattern('style')}|{_TAG}|{_COMMENT}|{_DECLARATION})"
# HTML void elements, which have no content and no end tag.
_VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"


def _until_tag_pattern(stop_pattern: str) -> str:
    """Build a pattern for everything before the next real tag that matches ``stop_pattern``."""
    return f"(?:{_TEXT}|<(?!{stop_pattern}){_TOKEN})*+"


def _attribute_prefix_pattern(attribute: str) -> str:
    """Build a pattern for a start tag up to where the value of ``attribute`` begins."""
    other_attributes = rf"(?:[\s/]++|(?!(?i:{attribute})[\s=/>]){_ATTRIBUTE})*+"
    return rf"{_NAME}{other_attributes}(?i:{attribute})\s*+=\s*+"


def _extract_text_nodes(html: Column) -> Column:
    return F.regexp_extract_all(html, F.lit(rf"\G(?:<{_TOKEN})*+((?:{_TEXT})++)"), 1)


def anchors(html: Column | str) -> Column:
    """Extract each anchor's HTML in document order. As in browsers, a new anchor closes an open one."""
    anchor_tag = f"[aA]{_NAME_END}"
    pattern = rf"\G{_until_tag_pattern(anchor_tag)}(<{anchor_tag}{_TAG_REST}{_until_tag_pattern(f'/?{anchor_tag}')})"
    return F.regexp_extract_all(html, F.lit(pattern), 1)


def anchor_href(anchor: Column) -> Column:
    """Return the decoded ``href`` of an anchor, or an empty string if it has none."""
    value_pattern = r"""["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
    href = F.regexp_extract(
        anchor, rf"\A<{_attribute_prefix_pattern('href')}{value_pattern}", 1
    )
    return decode_entities(href, in_attribute=True)


def extract_anchor_title(anchor: Column) -> Column:
    """Decode and trim each text node of an anchor, then concatenate them without a separator."""
    nodes = F.transform(
        _extract_text_nodes(anchor), lambda node: trim(decode_entities(node))
    )
    return F.array_join(nodes, "")


def _count_segments_until_closed(segments: Column) -> Column:
    """Count the segments before the matching end tag. Each begins with a start or end tag."""

    def track_depth(acc: Column, segment: Column) -> Column:
        depth = acc.depth + F.when(segment.startswith("</"), -1).otherwise(1)
        next_acc = F.struct(depth.alias("depth"), (acc.seen + 1).alias("seen"))
        return F.when(depth > 0, next_acc).otherwise(acc.withField("depth", F.lit(-1)))

    initial = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("seen"))
    return F.aggregate(segments, initial, track_depth, lambda acc: acc.seen)


def _extract_first_element(html: Column) -> Column:
    """Extract the leading element of ``html``, up to its matching end tag or the end of the input.

    The input is split only at tags with the element's own name, as no others affect its nesting.
    Returns an empty string for a void or self-closing element.
    """
    same_tag_pattern = rf"/?(?i:\Q%\E){_NAME_END}{_TAG_REST}(?<!/>)"
    segment_pattern = rf"\G<(?!(?i:{_VOID_TAGS}){_NAME_END}){_TAG}(?<!/>){_until_tag_pattern(same_tag_pattern)}"
    tag_name = F.regexp_extract(F.substring_index(html, ">", 1), r"\A<([^\s/\\]*)", 1)
    return bind(
        F.regexp_extract_all(
            html, F.replace(F.lit(segment_pattern), F.lit("%"), tag_name), 0
        ),
        lambda segments: F.array_join(
            F.slice(segments, 1, _count_segments_until_closed(segments)), ""
        ),
    )


def extract_content(html: Column, class_markers: Sequence[str]) -> Column:
    """Extract the text of the first element whose class contains one of ``class_markers``.

    Returns ``struct<has_container, content_text>``. Falls back to the text of the whole page if
    no element matches. Text nodes are decoded, left untrimmed and joined with newlines.
    """
    marker_pattern = "|".join(map(re.escape, class_markers))
    value_pattern = rf"""(?:"[^"]*?|'[^']*?|(?!["'])[^\s>]*?)(?:{marker_pattern})"""
    container_pattern = f"(?!(?i:script|style){_NAME_END}){_attribute_prefix_pattern('class')}{value_pattern}"

    def build_content_struct(remaining_html: Column) -> Column:
        has_container = remaining_html != ""
        content_html = F.when(
            has_container, _extract_first_element(remaining_html)
        ).otherwise(html)
        text = decode_entities(F.array_join(_extract_text_nodes(content_html), "\n"))
        return F.struct(
            has_container.alias("has_container"), text.alias("content_text")
        )

    return bind(
        F.regexp_replace(html, rf"\A{_until_tag_pattern(container_pattern)}", ""),
        build_content_struct,
    )
