"""What a page's own style sheets and style attributes hide.

Only ``display`` and ``visibility`` matter. As in browsers, a declaration counts by
importance, then by how specific its selector is, then by its place. Selectors may
name tags, classes, ids, attributes, ancestors and parents. Where a selector asks for
more, such as a place among siblings, it never hides text but may show it again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

# The screen that pages are laid out for, in pixels, and what else it offers.
SCREEN = {"width": 1280, "height": 800, "device-width": 1280, "device-height": 800}
_OFFERS = {
    "orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine",
    "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference", "scripting": "enabled",
    "display-mode": "browser",
}
_UNITS = {"px": 1, "em": 16, "rem": 16, "pt": 4 / 3, "in": 96, "cm": 96 / 2.54, "mm": 96 / 25.4, "": 1}
_MOST_NESTED = 1000

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.S)
_PIECE = re.compile(r"((?:[^{};\"'\\]|\\.|\"(?:[^\"\\\n]|\\.)*\"|'(?:[^'\\\n]|\\.)*'|[\"'\\])*+)([{};]|\Z)", re.S)
_DECLARATION = re.compile(r"\s*(display|visibility)\s*:\s*([\w-]+)[^!]*(!\s*important)?\s*", re.I)
_CONCERNED = re.compile(r"display|visibility", re.I)
_LIST = re.compile(r",(?![^(]*\))")
_LENGTH = re.compile(r"([\d.]+)([a-z]*)")
_NAME = r"(?:[\w-]|[^\x00-\x7f]|\\.)+"
_PART = re.compile(
    rf"([.#]?)({_NAME})|(\*)|\[\s*([\w:-]+)\s*(?:([~|^$*]?=)\s*(\"[^\"]*\"|'[^']*'|[^\]\s]+)[^\]]*)?\]"
    r"|(::?[\w-]+(?:\((?:[^()]|\([^()]*\))*\))?)|\s*([>+~])\s*|(\s+)")
# States that a page is not in while it is just read, and boxes that hold none of its text.
_PASSING = re.compile(r"::|:(?:hover|focus|active|target|checked|visited|before|after|first-l|disabled|invalid|root|host)")
_COMPARE = {
    "=": lambda have, value: have == value, "~=": lambda have, value: value in have.split(),
    "|=": lambda have, value: have == value or have.startswith(value + "-"),
    "^=": lambda have, value: have.startswith(value), "$=": lambda have, value: have.endswith(value),
    "*=": lambda have, value: value in have,
}


def _feature(text: str) -> bool | None:
    """Whether the screen has a feature such as ``min-width: 600px``; None if that is unknown."""
    name, _, value = (part.strip() for part in text.partition(":"))
    if not value:
        found = re.fullmatch(r"(?:([\d.]+[a-z]*)\s*(<=?)\s*)?([a-z-]+)(?:\s*([<>]=?)\s*([\d.]+[a-z]*))?", name)
        if not found or found[3] not in SCREEN:
            return True if name in ("color", "hover", "pointer", "width", "height") else None
        bounds = [(found[1], {"<": ">", "<=": ">="}.get(found[2])), (found[5], found[4])]
        checks = [(sign, _LENGTH.fullmatch(length)) for length, sign in bounds if length]
        have = SCREEN[found[3]]
    else:
        if name in _OFFERS:
            return _OFFERS[name] == value
        sign = {"min": ">=", "max": "<="}.get(name[:3], "=")
        have = SCREEN.get(name[4:] if sign != "=" else name)
        checks = [(sign, _LENGTH.fullmatch(value))]
    if have is None or any(not length or length[2] not in _UNITS for _, length in checks):
        return None
    compare = {">=": lambda x: have >= x, "<=": lambda x: have <= x, ">": lambda x: have > x, "<": lambda x: have < x,
               "=": lambda x: have == x}
    return all(compare[sign](float(length[1]) * _UNITS[length[2]]) for sign, length in checks)


def on_screen(media: str) -> bool:
    """Whether a list of media queries holds for a normal screen."""
    media = " ".join(media.lower().split())

    def holds(query: str) -> bool:
        negated = re.match(r"not\s+(?!\()", query)
        query = re.sub(r"^(?:not\s+(?!\()|only\s+)", "", query)
        parts = [re.split(r"\s+and\s+|(?<=\))\s*and\s*", choice) for choice in re.split(r"\s+or\s+", query)]
        answers = []
        for choice in parts:
            found = []
            for part in choice:
                wrong = re.match(r"not\s*\(", part)
                inner = re.fullmatch(r"(?:not\s*)?\((.*)\)", part)
                one = _feature(inner[1].strip()) if inner else part in ("all", "screen")
                found.append(None if one is None else one != bool(wrong))
            answers.append(False if False in found else None if None in found else True)
        answer = True if True in answers else None if None in answers else False
        return answer is not None and answer != bool(negated)

    return not media or any(holds(query.strip()) for query in _LIST.split(media))


def _at_rule(text: str) -> bool:
    name, _, rest = text[1:].replace("(", " (", 1).partition(" ")
    return name.lower() == "layer" or (name.lower() == "media" and on_screen(rest)) or (
        name.lower() == "supports" and not rest.strip().lower().startswith("not"))


def declarations(css: str) -> Iterator[tuple[list[str], str, bool | None, bool]]:
    """Selectors, property, whether it shows (None: as the parent), and importance, of all that counts on a screen."""
    open_: list[tuple[list[str], bool]] = [([], True)]
    for text, mark in _PIECE.findall(_COMMENT.sub(" ", css)):
        selectors, counts = open_[-1]
        text = text.strip()
        if mark == "{":
            if text.startswith("@"):
                open_.append((selectors, counts and _at_rule(text)))
                continue
            inner = [s.strip() for s in _LIST.split(text)]
            if selectors:
                # A rule within a rule.
                counts = counts and len(inner) * len(selectors) <= _MOST_NESTED
                inner = [s.replace("&", o) if "&" in s else f"{o} {s}" for o in selectors for s in inner] if counts else inner
            open_.append((inner, counts))
            continue
        if counts and selectors and (found := _DECLARATION.fullmatch(text)):
            name, value = found[1].lower(), found[2].lower()
            as_parent = name == "visibility" and value in ("inherit", "unset", "revert")
            if as_parent or value != "revert":
                yield selectors, name, None if as_parent else value not in ("none", "hidden", "collapse"), bool(found[3])
        if mark == "}" and len(open_) > 1:
            open_.pop()


class Selector:
    """Groups of elements, the innermost first; those of a group are each other's parents."""

    def __init__(self, text: str):
        self.groups, self.weight, self.exact, self.possible, at = [[[]]], [0, 0, 0], True, True, 0
        while at < len(text):
            part = _PART.match(text, at)
            if not part:
                self.possible = False
                return
            at = part.end()
            sign, name, _, attribute, compare, value, state, joint, space = part.groups()
            element = self.groups[0][0]
            if name:
                name = re.sub(r"\\(.)", r"\1", name)
                element.append((sign, name if sign else name.lower(), None))
                self.weight[{"#": 0, ".": 1, "": 2}[sign]] += 1
            elif attribute:
                element.append((compare or "[", attribute.lower(), (value or "").strip("\"'")))
                self.weight[1] += 1
            elif state and (others := self._excluded(state)):
                element.append((":not", others, None))
                self.weight = [a + b for a, b in zip(self.weight, max(o.weight for o in others))]
            elif state:
                self.exact = False
                self.possible &= not _PASSING.match(state)
                self.weight[1] += 1
            elif joint == ">":
                self.groups[0].insert(0, [])
            elif joint:
                self.groups, self.exact = [[[]]], False
            elif space:
                self.groups.insert(0, [[]])

    @staticmethod
    def _excluded(state: str) -> list[Selector]:
        """The single elements in ``:not(...)``, if it is one and names no others."""
        others = [Selector(s.strip()) for s in _LIST.split(state[5:-1])] if state.lower().startswith(":not(") else []
        return others if all(o.possible and o.exact and len(o.groups) == len(o.groups[0]) == 1 for o in others) else []

    @property
    def key(self) -> str:
        """A tag, class or id that the element itself must have."""
        return next((sign + name for sign, name, _ in self.groups[0][0] if sign in ("", ".", "#")), "*")

    def matches(self, line: tuple) -> bool:
        """``line`` is the element and, in the same form, the line of its parent."""
        for n, group in enumerate(self.groups):
            while line and not _fits(group, line):
                if not n:
                    return False
                line = line[1]
            if not line:
                return False
            for _ in group:
                line = line[1]
        return True


def _fits(group: list, line: tuple) -> bool:
    for element in group:
        if not line:
            return False
        node, line = line
        for sign, name, value in element:
            have = node.attributes
            if sign == "":
                right = node.tag == name
            elif sign == ".":
                right = name in have.get("class", "").split()
            elif sign == "#":
                right = have.get("id") == name
            elif sign == ":not":
                right = not any(other.matches((node, ())) for other in name)
            else:
                right = name in have and (sign == "[" or _COMPARE[sign](have[name], value))
            if not right:
                return False
    return True


class Styles:
    """The rules of all style sheets of a page, given in order."""

    def __init__(self, sheets: list[str]):
        self.rules: dict[str, list] = {}
        for order, (selectors, name, shows, important) in enumerate(d for css in sheets for d in declarations(css)):
            for selector in map(Selector, selectors):
                if selector.possible and (selector.exact or shows is not False):
                    rank = (important, 0, *selector.weight, order)
                    self.rules.setdefault(selector.key, []).append((rank, name, shows, selector))

    def of(self, line: tuple, hidden: bool) -> tuple[bool, bool | None]:
        """Whether an element is displayed, and whether it is visible (None: as its parent is).

        ``hidden`` tells whether it is not displayed unless a rule says so.
        """
        a = line[0].attributes
        best = {"display": ((), not hidden), "visibility": ((), None)}
        if self.rules:
            keys = {"*", line[0].tag, f"#{a.get('id')}", *(f".{c}" for c in a.get("class", "").split())}
            for key in keys & self.rules.keys():
                for rank, name, shows, selector in self.rules[key]:
                    if rank > best[name][0] and selector.matches(line):
                        best[name] = rank, shows
        if "style" in a and _CONCERNED.search(a["style"]):
            for order, (_, name, shows, important) in enumerate(declarations("*{" + a["style"])):
                if (rank := (important, 1, 0, 0, 0, order)) > best[name][0]:
                    best[name] = rank, shows
        return best["display"][1], best["visibility"][1]
