"""URL allowlists and blocklists, matched with one broadcast trie so the cost per URL is independent of list size."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.llm.tasks import sanitize_utf8, with_computed_columns

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``.

    The host is lowercase. The path either starts with a slash or is empty, which also matches URLs without a path.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(f"Not a usable rule: {self!r}")

    @classmethod
    def parse(cls, line: str) -> "UrlRule":
        """Parse a rule list entry such as ``block example.com/ads/``."""
        verdict, pattern = line.split()
        host, slash, rest = pattern.partition("/")
        return cls(verdict, host.translate(_LOWER_CASE), slash + rest)

    @property
    def pattern(self) -> str:
        """The host and path as written in a rule list."""
        return self.host + self.path

    def precedence(self) -> tuple[int, int, bool]:
        """Return a sort key that ranks rules by pattern length, then host length, then block over allow."""
        return len(self.pattern), len(self.host), self.verdict == BLOCK


@dataclass
class RuleTrie:
    """A trie of rules keyed by reversed host labels, then path segments. Nodes are numbered, with the root at 0.

    Segments keep their trailing slash to distinguish them from host labels. The part of a rule's path after the last
    slash is its stem, which is prefix-matched against the URL's next segment.
    """

    edges: dict[tuple[int, str], int] = field(default_factory=dict)
    stems: dict[tuple[int, str], UrlRule] = field(default_factory=dict)
    longest_stem: dict[int, int] = field(default_factory=dict)

    def add(self, rule: UrlRule) -> None:
        """Insert a rule. If two rules share a pattern, the block rule takes precedence."""
        *segments, stem = rule.path.split("/")
        node = 0
        for token in [
            *reversed(rule.host.split(".")),
            *(f"{segment}/" for segment in segments),
        ]:
            node = self.edges.setdefault((node, token), len(self.edges) + 1)
        self.stems[node, stem] = max(
            rule, self.stems.get((node, stem), rule), key=UrlRule.precedence
        )
        self.longest_stem[node] = max(len(stem), self.longest_stem.get(node, 0))

    def longest_match(self, host: str, path: str) -> UrlRule | None:
        """Return the matching rule with the highest precedence, or None if no rule matches."""
        return max(self._fitting(host, path), key=UrlRule.precedence, default=None)

    def _fitting(self, host: str, path: str) -> Iterator[UrlRule]:
        node = 0
        for label in reversed(host.split(".")):
            if (node := self.edges.get((node, label))) is None:
                return
            yield from self._fitting_below(node, path)

    def _fitting_below(self, node: int, path: str) -> Iterator[UrlRule]:
        for segment in path.split("/"):
            for prefix_length in range(
                min(len(segment), self.longest_stem.get(node, -1)) + 1
            ):
                if rule := self.stems.get((node, segment[:prefix_length])):
                    yield rule
            if (node := self.edges.get((node, f"{segment}/"))) is None:
                return


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the pattern of the longest matching ``rule``, and its ``verdict``.

    The host is everything between the first ``://`` and the next ``/``, ``?`` or ``#``, including any port or user
    name, with A-Z lowercased. The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Duplicate rows get identical results, empty input yields empty output, and columns with these names are replaced.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}.")
    trie = RuleTrie()
    for rule in rules:
        trie.add(rule)
    url = F.coalesce(sanitize_utf8(url_column), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )
    match_urls = partial(_match_url_block, trie, default)
    return with_computed_columns(
        parsed,
        [F.col("host"), F.col("path")],
        match_urls,
        "rule string, verdict string",
    )


def _match_url_block(
    trie: RuleTrie, default: str, hosts: pa.Array, paths: pa.Array
) -> tuple[list, list]:
    rules = list(map(trie.longest_match, hosts.to_pylist(), paths.to_pylist()))
    return [rule and rule.pattern for rule in rules], [
        rule.verdict if rule else default for rule in rules
    ]
