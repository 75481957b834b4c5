"""Keyword rules and the skill dictionary, applied as projections.

Each list is embedded in the query plan as a single array literal, so plan size is independent of
the number of rules, and classification needs no join and supports streaming.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide import domain
from jobtide.functions.binding import bind

# Fallback label per rule set when no rule matches. Other rule sets default to null.
DEFAULT_LABELS = {
    "city": domain.OTHER,
    "company_size": domain.STARTUP,
    "position_category": domain.OTHER,
}

_WHOLE_WORD_TEMPLATE = "(?<![A-Za-z]){}(?![A-Za-z])"


def _struct_array_literal(entries: Iterable[dict], schema: str) -> Column:
    """Build an array of structs that the optimizer constant-folds into a single literal."""
    return F.from_json(F.lit(json.dumps(list(entries))), f"array<struct<{schema}>>")


class Rule(NamedTuple):
    """A rule that assigns ``label_name`` to text containing ``keyword`` as a literal substring."""

    rule_id: int
    rule_set: str
    label_name: str
    keyword: str
    ignore_case: bool


class KeywordClassifier:
    """Rule-based text classifier. In each rule set, the match with the lowest ID takes precedence."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = sorted(rules)

    def _matches(self, rule_set: str, text: Column) -> Column:
        """Return the rules in ``rule_set`` that match ``text``, in priority order."""
        rules = [rule for rule in self.rules if rule.rule_set == rule_set]
        rule_array = _struct_array_literal(
            (
                rule._asdict()
                | ({"keyword": rule.keyword.lower()} if rule.ignore_case else {})
                for rule in rules
            ),
            "rule_id bigint, label_name string, keyword string, ignore_case boolean",
        )

        def filter_rules(case_variants: Column) -> Column:
            return F.filter(
                rule_array,
                lambda rule: case_variants[rule.ignore_case.cast("int")].contains(
                    rule.keyword
                ),
            )

        # Lowercasing costs more than all the keyword checks combined, so do it at most once.
        lowercased = [F.lower(text)] if any(rule.ignore_case for rule in rules) else []
        return bind(F.array(text, *lowercased), filter_rules)

    def label(self, rule_set: str, text: Column) -> Column:
        """Return the label that ``rule_set`` assigns to ``text``. Null text matches no rule."""
        default = F.lit(DEFAULT_LABELS.get(rule_set)).cast("string")
        return F.coalesce(
            F.get(self._matches(rule_set, text), 0)["label_name"], default
        )

    def matching_ids(self, rule_set: str, text: Column) -> Column:
        """Return the IDs of all rules in ``rule_set`` that match ``text``, in priority order."""
        return self._matches(rule_set, text)["rule_id"]


class SkillKeyword(NamedTuple):
    """A mapping from a keyword found in pages to its canonical skill name."""

    keyword_id: int
    keyword: str
    skill_name: str
    skill_group: str | None


class SkillDictionary:
    """An ordered list of skill keywords. Matching is case-sensitive and matches may overlap."""

    def __init__(self, keywords: Iterable[SkillKeyword]):
        self.keywords = sorted(keywords)

    @property
    def groups(self) -> list[tuple[str, str]]:
        """The distinct ``(skill_group, skill_name)`` pairs."""
        grouped = (entry for entry in self.keywords if entry.skill_group is not None)
        return sorted({(entry.skill_group, entry.skill_name) for entry in grouped})

    def found_in(self, text: Column, whole_word: bool = False) -> Column:
        """Return the entries whose keyword occurs in ``text``.

        With ``whole_word``, a match must not be adjacent to an ASCII letter. Korean particles and
        version digits attach directly to skill names, so they do not prevent a match.
        """
        entries = _struct_array_literal(
            (
                entry._asdict()
                | {"as_word": _WHOLE_WORD_TEMPLATE.format(re.escape(entry.keyword))}
                for entry in self.keywords
            ),
            "keyword_id bigint, keyword string, skill_name string, as_word string",
        )

        def filter_entries(bound_text: Column) -> Column:
            matches = F.filter(
                entries, lambda entry: bound_text.contains(entry.keyword)
            )
            if whole_word:
                return F.filter(
                    matches, lambda entry: F.rlike(bound_text, entry.as_word)
                )
            return matches

        return bind(text, filter_entries)

    def skills_in(self, text: Column, whole_word: bool = False) -> Column:
        """Return the distinct skill names mentioned in ``text``, in dictionary order."""
        return F.array_distinct(self.found_in(text, whole_word)["skill_name"])
