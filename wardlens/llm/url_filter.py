"""Allow or block URLs using site rules and glob patterns, matched in a single pass by one automaton."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, translate

from wardlens.llm.globs import GlobAutomaton, escape_glob
from wardlens.llm.tasks import map_texts

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class SiteRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def globs(self) -> list[str]:
        if self.path[:1] not in ("", "/") or "/" in self.host:
            raise ValueError(
                f"In {self}, the path must start with a slash, and the host must have none"
            )
        host_glob = f"*.{escape_glob(self.host.lower())}"
        return (
            [f"{host_glob}{escape_glob(self.path)}**"]
            if self.path
            else [host_glob, f"{host_glob}/**"]
        )


class Pattern(NamedTuple):
    """A glob matched against the canonical URL (a leading dot, host and path), e.g. ``.www.example.org/a/b``."""

    verdict: str
    glob: str


# Hostname keywords for gambling, adult, pharmacy, tracking and spam sites, plus non-text file extensions.
DEFAULT_BLOCK_PATTERNS = (
    *(
        Pattern(BLOCK, f"*[.-]{keyword}[.-]**")
        for keyword in "ads adserver adult bets betting casino pills poker porn spam viagra xxx".split()
    ),
    *(
        Pattern(BLOCK, f"*/**.{suffix}")
        for suffix in "apk dmg exe iso msi torrent".split()
    ),
)


def evaluate_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    patterns: Sequence[Pattern] = DEFAULT_BLOCK_PATTERNS,
    *,
    default: str = ALLOW,
) -> DataFrame:
    """Evaluate each full ``url`` against the rules and patterns, without a shuffle.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``, with one row per input row
    regardless of its ID. Other columns are ignored, and empty input produces no rows.

    The longest matching site rule takes precedence, with block rules winning ties. If no rule matches, the first
    matching pattern applies, falling back to ``default``. ``rule`` or ``pattern`` identifies the one applied.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    follows it, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    if not {default, *(entry.verdict for entry in [*rules, *patterns])} <= {
        ALLOW,
        BLOCK,
    }:
        raise ValueError(f"A verdict is either {ALLOW!r} or {BLOCK!r}")
    rules_by_priority = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    entries = [
        (glob, (rule.host + rule.path, rule.verdict, None))
        for rule in rules_by_priority
        for glob in rule.globs()
    ]
    entries += [
        (pattern.glob, (None, pattern.verdict, pattern.glob)) for pattern in patterns
    ]
    entries.append(("**", (None, default, None)))
    globs, outcomes = zip(*entries)
    automaton = GlobAutomaton(globs)

    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    outcome = map_texts(
        lambda urls: [outcomes[match] for match in automaton.first_matches(urls)],
        "rule string, verdict string, pattern string",
        concat(lit("."), "host", "path"),
    )
    parsed_df = pages.select("page_id", host.alias("host"), path.alias("path"))
    return parsed_df.withColumn("outcome", outcome).select(
        "page_id", "host", "path", "outcome.*"
    )
