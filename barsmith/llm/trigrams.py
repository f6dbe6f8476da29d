"""Which trigrams must a text contain before a regular expression can match it?"""

from __future__ import annotations

from re import _constants as op
from re import _parser

#: Beyond this many alternatives a part of an expression counts as unknown.
MOST_WAYS = 64


def spellings(parsed) -> list[list[str]]:
    """The ways to match, each as the literal strings that occur in it, in order.

    Strings at both ends may go on in what stands next to them, so an unknown part is
    shown by an empty string between two others.
    """
    ways = [[""]]
    for kind, value in parsed:
        if kind is op.LITERAL:
            part = [[chr(value).lower()]]
        elif kind is op.SUBPATTERN:
            part = spellings(value[-1])
        elif kind is op.BRANCH:
            part = [w for branch in value[1] for w in spellings(branch)]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            part = [[""], *spellings(value[2])]
        elif kind is op.MAX_REPEAT and value[0] == value[1]:
            part = spellings(list(value[2]) * min(value[0], 8)) if value[0] <= 8 else [["", "", ""]]
        else:
            part = [["", "", ""]]
        if len(ways) * len(part) > MOST_WAYS:
            part = [["", "", ""]]
        ways = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in ways for b in part]
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """An OR of ANDs of lower-case trigrams that every match contains; None if there is no such query."""
    ways = [frozenset(s[i : i + 3] for s in way for i in range(len(s) - 2)) for way in spellings(_parser.parse(pattern))]
    if not all(ways):
        return None
    return [w for w in dict.fromkeys(ways) if not any(other < w for other in ways)]
