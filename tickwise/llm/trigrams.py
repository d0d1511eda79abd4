"""Which trigrams a text must hold for a regular expression to match."""

from __future__ import annotations

from re import _parser


def required_trigrams(pattern: str) -> list[list[str]]:
    """Lower-case trigrams that any match contains: one list per alternative.

    A text can only match if it holds all trigrams of some list. No lists
    means that nothing is mandatory and every text has to be scanned.
    """
    alternatives = [sorted({run[i : i + 3] for run in runs for i in range(len(run) - 2)}) for runs in _literals(_parser.parse(pattern))]
    return [] if not all(alternatives) else [list(x) for x in sorted(set(map(tuple, alternatives)))]


def _literals(nodes) -> list[list[str]]:
    """Literal runs of every alternative; an empty run marks a place where anything may stand."""
    out = [[""]]
    for op, value in nodes:
        name, inner = str(op), None
        if name == "LITERAL":
            inner = [[chr(value).lower()]]
        elif name == "SUBPATTERN":
            inner = _literals(value[-1])
        elif name == "BRANCH":
            inner = [runs for branch in value[1] for runs in _literals(branch)]
        elif name == "MAX_REPEAT" and value[0] == value[1] == 1:
            inner = _literals(value[2])
        if inner is None:
            out = [[*runs, ""] for runs in out]
        else:
            out = [[*runs[:-1], runs[-1] + more[0], *more[1:]] for runs in out for more in inner]
    return out
