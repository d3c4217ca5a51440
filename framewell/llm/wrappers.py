"""Wrapper induction: infer the template of a set of pages as a union-free regular expression.

The wrapper is initialized from the first page. Each subsequent page is aligned with it, and every
mismatch generalizes it: content present on only one side becomes optional, repeated content becomes
a repeated group, and text that differs becomes a slot. Tags are balanced, so alignment proceeds
top-down, one level at a time. See Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic
Data Extraction from Large Web Sites" (2001).
"""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from framewell.llm.html_tokens import TEXT


@dataclass(eq=False)
class Term:
    """An element or text node in a wrapper, with all the page `tokens` it has matched."""

    label: str
    is_optional: bool = False
    tokens: list[list] = field(default_factory=list)
    body: list["Group"] = field(default_factory=list)

    @property
    def children(self) -> Iterator["Term"]:
        """The direct children of this term."""
        return (term for group in self.body for term in group.terms)

    def __str__(self) -> str:
        if self.label == TEXT:
            texts = {token[1] for token in self.tokens}
            pattern = repr(texts.pop()) if len(texts) == 1 else TEXT
        else:
            pattern = f"<{self.label}>{''.join(map(str, self.body))}</>"
        return f"({pattern})?" if self.is_optional else pattern


@dataclass
class Group:
    """A sequence of terms that matches once, or one or more times if `is_repeated` is set."""

    terms: list[Term]
    is_repeated: bool

    def __str__(self) -> str:
        pattern = "".join(map(str, self.terms))
        return f"({pattern})+" if self.is_repeated else pattern


def _find_variable_count_symbols(
    streams: Sequence[Sequence[Hashable]],
) -> set[Hashable]:
    """Return the symbols whose count varies across the streams that contain them."""
    symbol_counts = {
        item for stream in set(map(tuple, streams)) for item in Counter(stream).items()
    }
    return {
        symbol
        for symbol, n in Counter(symbol for symbol, _ in symbol_counts).items()
        if n > 1
    }


def _assign_symbols(streams: Sequence[Sequence[list]]) -> list[tuple]:
    """Map streams of sibling tokens to symbols, where equal symbols match the same template term.

    Labels with the same count in every stream that contains them are matched by occurrence number.
    Other tokens are distinguished by their child labels, and those whose count still varies are
    treated as repeats.
    """
    variable_labels = _find_variable_count_symbols(
        [[token[0] for token in stream] for stream in streams]
    ) - {TEXT}
    signatures = [
        [
            (
                label,
                (
                    frozenset(child[0] for child in content)
                    if label in variable_labels
                    else None
                ),
            )
            for label, content, *_ in stream
        ]
        for stream in streams
    ]
    repeated_signatures = _find_variable_count_symbols(signatures)

    def number_occurrences(stream: list[tuple]) -> Iterator[tuple]:
        counts = {}
        for signature in stream:
            counts[signature] = (
                0 if signature in repeated_signatures else counts.get(signature, 0) + 1
            )
            yield *signature, counts[signature]

    return [tuple(number_occurrences(stream)) for stream in signatures]


def _align_symbols(
    wrapper_symbols: list[tuple], stream: Sequence[tuple]
) -> list[tuple]:
    """Merge a stream's new symbols into the wrapper, each after the preceding shared symbol."""
    known = set(wrapper_symbols)
    insertions = defaultdict(list)
    anchor = None
    for symbol in dict.fromkeys(stream):
        if symbol in known:
            anchor = symbol
        else:
            insertions[anchor].append(symbol)
    return insertions[None] + [
        s for symbol in wrapper_symbols for s in (symbol, *insertions.get(symbol, ()))
    ]


def _group_repeated_terms(terms: list[Term], paths: list[list[int]]) -> list[Group]:
    """Group terms spanned by a back edge in any path as repeated, and mark skipped terms optional."""
    depth_deltas = [0] * len(terms)
    loop_starts = set()
    for path in paths:
        for src, dst in pairwise(path):
            if dst <= src:
                depth_deltas[dst] += 1
                depth_deltas[src] -= 1
                loop_starts.add(dst)

    groups, group_ids = [], []
    for position, (term, loop_depth) in enumerate(
        zip(terms, accumulate(depth_deltas, initial=0))
    ):
        if not loop_depth:
            groups.append(Group([], position in loop_starts))
        groups[-1].terms.append(term)
        group_ids.append(len(groups) - 1)

    repeat_counts = Counter(
        group_ids[b] for path in paths for a, b in pairwise(path) if b <= a
    )
    visit_counts = Counter(position for path in paths for position in path)
    for position, term in enumerate(terms):
        term.is_optional = (
            visit_counts[position] < len(paths) + repeat_counts[group_ids[position]]
        )
    return groups


def _generalize(term: Term) -> None:
    """Recursively infer an element's body from the contents of all its matched tokens."""
    streams = [token[1] for token in term.tokens]
    symbol_streams = _assign_symbols(streams)
    distinct_streams = list(dict.fromkeys(symbol_streams))
    wrapper_symbols: list[tuple] = []
    for stream in distinct_streams:
        wrapper_symbols = _align_symbols(wrapper_symbols, stream)

    positions = {symbol: position for position, symbol in enumerate(wrapper_symbols)}
    children = [Term(symbol[0]) for symbol in wrapper_symbols]
    term.body = _group_repeated_terms(
        children,
        [[positions[symbol] for symbol in stream] for stream in distinct_streams],
    )
    for stream, symbols in zip(streams, symbol_streams):
        for token, symbol in zip(stream, symbols):
            children[positions[symbol]].tokens.append(token)
    for child in children:
        if child.label != TEXT:
            _generalize(child)


def infer_wrapper(pages: Sequence[list]) -> Term:
    """Infer a wrapper that matches all the given pages, as returned by `html_tokens.tokenize`."""
    wrapper = Term("html", tokens=list(pages))
    _generalize(wrapper)
    return wrapper
