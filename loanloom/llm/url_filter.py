"""Allow or block pages using wildcard URL rules, in a single pass without a shuffle.

Rules are glob patterns (see ``shift_and``) matched against the canonical URL: a dot, the lowercased host, and
the path. The leading dot lets ``*.example.org/**`` match ``example.org`` as well as its subdomains.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.errors import LoanloomError
from loanloom.llm.batches import Columns, flatten_bytes, map_slices
from loanloom.llm.shift_and import GlobAutomaton, escape
from loanloom.llm.words import lower_ascii

ALLOW, BLOCK = "allow", "block"

# The masks take 64 bytes per pattern byte, so this limits the broadcast to 32 MB.
MAX_PATTERN_BYTES = 500_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A glob ``pattern`` and its ``verdict``. ``site`` holds the host and path for rules from ``build_site_rules``."""

    verdict: str
    pattern: str
    site: str | None = None


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Build rules from (verdict, host, path) tuples, matching the path prefix on the host and its subdomains.

    Rules are sorted by site length, longest first. Block rules take precedence on ties.
    """
    rules = [
        UrlRule(
            verdict,
            f"*.{escape(host.encode().lower().decode() + path)}{'**' if path else '/**'}",
            host + path,
        )
        for verdict, host, path in sites
    ]
    host_only_rules = [
        UrlRule(rule.verdict, rule.pattern[:-3], rule.site)
        for rule in rules
        if "/" not in rule.site
    ]
    return sorted(
        rules + host_only_rules,
        key=lambda rule: (-len(rule.site), rule.verdict != BLOCK),
    )


def parse_rules(text: str) -> list[UrlRule]:
    """Parse one rule (a verdict and a pattern) per line, in order. Blank lines and ``#`` comments are skipped."""
    rules = []
    for line_number, line in enumerate(text.splitlines(), 1):
        fields = line.split()
        if not fields or fields[0].startswith("#"):
            continue
        if len(fields) != 2 or fields[0] not in (ALLOW, BLOCK):
            raise LoanloomError(
                f"line {line_number} of the rules must be {ALLOW} or {BLOCK}, followed by one pattern"
            )
        rules.append(UrlRule(*fields))
    return rules


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default_verdict: str = ALLOW
) -> DataFrame:
    """Assign each page the verdict of the first rule matching its ``url``, or ``default_verdict`` if none matches.

    Returns ``page_id``, ``host``, ``path``, the matched rule's ``pattern`` and ``site`` (null if unmatched)
    and ``verdict``. The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and includes the port.
    The path continues up to ``?`` or ``#``.

    A URL that is null or lacks ``://`` has an empty host and path. URLs are never truncated. Rows are
    evaluated independently, so null ids and duplicate rows are preserved. Other columns are ignored.
    """
    if not {default_verdict, *(rule.verdict for rule in rules)} <= {ALLOW, BLOCK}:
        raise LoanloomError(f"a verdict is either {ALLOW} or {BLOCK}")
    patterns = [rule.pattern for rule in rules]
    if sum(len(pattern.encode()) + 1 for pattern in patterns) > MAX_PATTERN_BYTES:
        raise LoanloomError(
            f"the rules exceed {MAX_PATTERN_BYTES:,} bytes; apply them in several passes"
        )
    outcomes = [
        (None, None, default_verdict),
        *((rule.pattern, rule.site, rule.verdict) for rule in rules),
    ]
    rules_bc = pages.sparkSession.sparkContext.broadcast(
        (
            GlobAutomaton.compile(patterns),
            [pa.array(column, pa.string()) for column in zip(*outcomes)],
        )
    )

    def match_batch(batch: pa.RecordBatch) -> Columns:
        automaton, outcome_columns = rules_bc.value
        indices = automaton.first_match(*flatten_bytes(batch["canonical"])) + 1
        return (
            batch["page_id"],
            batch["host"],
            batch["path"],
            *(column.take(indices) for column in outcome_columns),
        )

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    url_parts = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    schema = "page_id bigint, host string, path string, pattern string, site string, verdict string"
    return map_slices(
        url_parts.withColumn("canonical", F.concat(F.lit("."), "host", "path")),
        match_batch,
        schema,
        "canonical",
    )
