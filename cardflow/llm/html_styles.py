"""Parse and match the subset of a page's embedded CSS that affects visibility and text layout.

Tag, class, id and attribute selectors are supported, with descendant and child combinators. Rules
that depend on user interaction or the device, such as ``:hover`` or width queries, are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align|list-style)(?:-type)?\s*+:\s*+"
    r"([a-z-]++)[^;!]*+(!\s*+important)?"
)
_STRING = r""""[^"\n]*+"|'[^'\n]*+'"""
_COMMENT = re.compile(rf"(?s)({_STRING})|/\*.*?(?:\*/|\Z)|<!--|-->")
_PUNCTUATION = re.compile(rf"{_STRING}|[{{}};]")
_ANY_SCREEN = re.compile(
    r"(?i)\A\s*+\Z|(?:\A|,)\s*+(?:only\s++)?(?:all|screen)\s*+(?:,|\Z)"
)
_SELECTOR_STEP = re.compile(r"\s*+(>?)\s*+((?:[^\s>\[]++|\[[^\]]*+\]?)++)")
_SIMPLE_SELECTOR = re.compile(
    r"""([.#][\w-]++)|\A([\w-]++|\*)|\[([\w-]++)(?:=["']?([^\]"']*+)["']?)?\]"""
)


class SelectorMatches(NamedTuple):
    """Selector steps matched by an element (``own``) and by it or any ancestor (``lineage``)."""

    own: frozenset[int] = frozenset()
    lineage: frozenset[int] = frozenset()


class _SelectorStep(NamedTuple):
    """A compound selector. Steps are numbered in order; only a selector's last step has a style."""

    number: int
    traits: frozenset[str]
    relation: str | None
    specificity: tuple[int, int, int]
    style: str


def matches_all_screens(media: str) -> bool:
    """Return whether a media query list applies to every screen."""
    return bool(_ANY_SCREEN.search(media))


def parse_declarations(style: str) -> dict[str, str]:
    """Parse layout properties, giving precedence to ``!important`` and then later declarations."""
    declarations = sorted(
        _DECLARATION.findall(style.lower()), key=lambda parts: bool(parts[2])
    )
    return {f"style:{name}": value for name, value, _ in declarations}


class StyleSheet:
    """CSS rules indexed by one simple selector per step.

    Matching an element checks only a few candidate steps and never revisits its ancestors.
    """

    def __init__(self, sheets: Iterable[str]):
        self._steps, self._count = defaultdict(list), 0
        for sheet in filter(
            re.compile(r"(?i)display|visib|white|align|list").search, sheets
        ):
            for selectors, style in _parse_rules(_COMMENT.sub(r"\1", sheet)):
                for selector in (
                    selectors.split(",") if parse_declarations(style) else ()
                ):
                    self._add(selector, style)

    def __bool__(self) -> bool:
        return self._count > 0

    def match(
        self, tag: str, attributes: Mapping[str, str], parent: SelectorMatches
    ) -> tuple[str, SelectorMatches]:
        """Return an element's declarations, lowest priority first, and matches for its children."""
        selectors = {"*", tag, f"#{attributes.get('id', '')}"}
        selectors.update(f".{name}" for name in attributes.get("class", "").split())
        for name, value in attributes.items():
            selectors.update((f"[{name}", f"[{name}={value}"))
        matches_by_combinator = {"child": parent.own, "descendant": parent.lineage}
        steps = [
            step
            for selector in selectors
            for step in self._steps.get(selector, ())
            if step.traits <= selectors
            and (
                not step.relation
                or step.number - 1 in matches_by_combinator[step.relation]
            )
        ]
        steps.sort(key=lambda step: (step.specificity, step.number))
        own = frozenset(step.number for step in steps if not step.style)
        lineage = parent.lineage if own <= parent.lineage else parent.lineage | own
        return ";".join(step.style for step in steps), SelectorMatches(own, lineage)

    def _add(self, selector: str, style: str) -> None:
        parts = _SELECTOR_STEP.findall(selector.strip())
        compounds = [_parse_compound_selector(compound) for _, compound in parts]
        if not all(compounds):
            return
        prefixes = [
            simple[0]
            for selectors in compounds
            for simple in selectors
            if simple != "*"
        ]
        num_ids, num_classes = prefixes.count("#"), prefixes.count(
            "."
        ) + prefixes.count("[")
        specificity = (num_ids, num_classes, len(prefixes) - num_ids - num_classes)
        for index, selectors in enumerate(compounds):
            combinator = (
                None if index == 0 else "child" if parts[index][0] else "descendant"
            )
            step_style = style if index == len(compounds) - 1 else ""
            step = _SelectorStep(
                self._count, frozenset(selectors), combinator, specificity, step_style
            )
            self._steps[selectors[-1]].append(step)
            self._count += 1


def _parse_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and declarations of each rule that applies to every screen."""
    stack, offset = [("", True)], 0
    for token in _PUNCTUATION.finditer(sheet):
        prelude, applies = stack[-1]
        in_rule = len(stack) > 1 and not prelude.startswith("@")
        if token[0] == "{":
            new_prelude = sheet[offset : token.start()].strip()
            if new_prelude.startswith("@"):
                applies &= new_prelude[:6].lower() == "@media" and matches_all_screens(
                    new_prelude[6:]
                )
            # The commas inside a function such as :not() do not separate selectors.
            stack.append(
                (re.sub(r"\([^()]*+\)", "()", new_prelude), applies and not in_rule)
            )
        elif token[0] == "}" and len(stack) > 1:
            stack.pop()
            if in_rule and applies:
                yield prelude, sheet[offset : token.start()]
        elif token[0] != ";" or in_rule:
            continue
        offset = token.end()


def _parse_compound_selector(compound: str) -> list[str]:
    """Split a compound selector into simple selectors, or return ``[]`` if any is unsupported."""
    matches = list(_SIMPLE_SELECTOR.finditer(compound))
    if "".join(match[0] for match in matches) != compound:
        return []
    return [
        class_or_id
        or (tag or f"[{name}").lower() + ("" if value is None else f"={value}")
        for class_or_id, tag, name, value in (match.groups() for match in matches)
    ]
