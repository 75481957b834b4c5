"""Decode HTML character references using the Python standard library's HTML5 entity table."""

from __future__ import annotations

import html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.binding import bind

# Entities such as "amp" and "nbsp" that are also recognised without a trailing semicolon.
_LEGACY_ENTITIES = {
    name: char for name, char in html5.items() if not name.endswith(";")
}
_LEGACY_ENTITY_PATTERN = "|".join(sorted(_LEGACY_ENTITIES, key=len, reverse=True))
# Spark map lookups are linear scans, so put these common entities first.
_NAMED_ENTITIES = {f"{name};": char for name, char in _LEGACY_ENTITIES.items()} | html5
# Browsers interpret these control codes as Windows-1252 characters.
_WINDOWS_1252_CODES = range(0x80, 0xA0)


def _decode_named_entity(
    segment: Column, name_pattern: str, entities: dict[str, str]
) -> Column:
    """Decode the entity name at the start of ``segment``; return null if not in ``entities``."""
    entity_map = F.from_json(F.lit(json.dumps(entities)), "map<string,string>")
    return bind(
        F.regexp_extract(segment, rf"\A{name_pattern}", 0),
        lambda name: F.when(
            name != "",
            F.concat(entity_map[name], F.substr(segment, F.length(name) + 1)),
        ),
    )


def _decode_code_point(point: Column) -> Column:
    is_valid = point.between(1, 0x10FFFF) & ~point.between(0xD800, 0xDFFF)
    hex_with_bom = F.concat(F.lit("0000FEFF"), F.lpad(F.hex(point), 8, "0"))
    character = F.translate(
        F.decode(F.unhex(hex_with_bom), "UTF-32"),
        "".join(map(chr, _WINDOWS_1252_CODES)),
        "".join(html.unescape(f"&#{code};") for code in _WINDOWS_1252_CODES),
    )
    return F.when(is_valid, character).otherwise("\ufffd")


def _decode_numeric_entity(segment: Column) -> Column:
    # Eight significant digits already exceed the Unicode range, so the rest can be ignored.
    decimal = F.regexp_extract(segment, r"\A#0*([0-9]{1,8})", 1)
    hexadecimal = F.conv(
        F.regexp_extract(segment, r"\A#[xX]0*(\p{XDigit}{1,8})", 1), 16, 10
    )
    point = F.coalesce(decimal.try_cast("bigint"), hexadecimal.try_cast("bigint"))
    suffix = F.regexp_replace(segment, r"\A#(?:[0-9]+|[xX]\p{XDigit}+);?", "")
    return F.concat(bind(point, _decode_code_point), suffix)


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode named and numeric character references, leaving unknown ones unchanged.

    With ``in_attribute``, a name without a semicolon is not decoded when followed by ``=``, a
    letter or a digit. This preserves query strings such as ``?a=1&copy=2``.
    """
    legacy_pattern = f"(?>{_LEGACY_ENTITY_PATTERN})" + (
        "(?![=A-Za-z0-9])" if in_attribute else ""
    )

    def decode_segment(segment: Column, index: Column) -> Column:
        decoded_named = F.coalesce(
            _decode_named_entity(segment, "[A-Za-z0-9]++;", _NAMED_ENTITIES),
            _decode_named_entity(segment, legacy_pattern, _LEGACY_ENTITIES),
            F.concat(F.lit("&"), segment),
        )
        return (
            F.when(index == 0, segment)
            .when(
                segment.rlike(r"\A#(?:\d|[xX]\p{XDigit})"),
                _decode_numeric_entity(segment),
            )
            .otherwise(decoded_named)
        )

    return F.array_join(F.transform(F.split(text, "&"), decode_segment), "")
