"""Secret scanning that links the parts of a credential, using only built-in Spark functions.

Matches of strong patterns are always reported. Weak patterns, such as a user name, a host or forty base64
characters, match too often for that, and are reported only near a complementary part in the same paragraph:
a secret near an identifier or endpoint, or vice versa. An interval join finds these pairs.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from channelwise.llm.columns import bind_once
from channelwise.llm.findings import (
    document_key,
    map_range_gaps,
    merge_ranges,
    join_findings,
)
from channelwise.sources.scratch import checkpoint_to_parquet

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

# Maximum distance, in code points, between parts of the same credential.
MAX_PAIR_DISTANCE = 256


@dataclass(frozen=True)
class CredentialPattern:
    """A regex for one kind of credential part. Matches are found left to right and do not overlap.

    The reported span is capture group ``group`` of the Java regex ``pattern``, and must end where the match
    ends. Matches whose span is shorter than ``shortest`` are dropped.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    shortest: int = 1
    weak: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_URL_USERINFO = r"[^\s/@]*@"
_SERVICE_SCHEMES = (
    "amqps?|mongodb|mysql|postgres|postgresql|rediss?|s3a?|s?ftp|smtps?|ssh"
)
_SERVICE_HOST_PREFIX = (
    f"(?:://{_URL_USERINFO}|(?:{_SERVICE_SCHEMES})://(?!{_URL_USERINFO}))"
)
_ACCOUNT_NAMES = "user(?:_?name)?|login|uid|(?:account|app|client|key|user)_?id"


def _build_assignment_pattern(name_pattern: str, value_pattern: str) -> str:
    """Build a case-insensitive regex for an assignment to a matching name, capturing the value as group 1."""
    return f"(?i)(?<![a-z])(?:{name_pattern}){_ASSIGNMENT_OPERATOR}({value_pattern})"


STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", SECRET, "[0-9a-f]{24,}"),
)
WEAK_PATTERNS = (
    CredentialPattern("base64", SECRET, "[A-Za-z0-9+/]{40,}={0,2}", weak=True),
    CredentialPattern(
        "passphrase",
        SECRET,
        _build_assignment_pattern("pass|passphrase|pwd|key|auth", r"""[^\s"',;]+"""),
        1,
        4,
        weak=True,
    ),
    CredentialPattern(
        "url_password", SECRET, r"://[^\s/:@]*:([^\s/@]+)(?=@)", 1, weak=True
    ),
    CredentialPattern(
        "account",
        IDENTIFIER,
        _build_assignment_pattern(_ACCOUNT_NAMES, r"[\w.@-]+"),
        1,
        weak=True,
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        _build_assignment_pattern("endpoint|host|server|url", r"[\w.:/-]+"),
        1,
        4,
        weak=True,
    ),
    CredentialPattern(
        "service", ENDPOINT, rf"{_SERVICE_HOST_PREFIX}([\w.-]+(?::\d+)?)", 1, weak=True
    ),
)
CREDENTIAL_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS

# A blank line ends a scope (a paragraph).
_SCOPE_BREAK = CredentialPattern("scope break", "scope break", r"\n[\x20\t\r]*\n")


def scan_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = MAX_PAIR_DISTANCE,
    whole_kinds: Collection[str] = (),
) -> DataFrame:
    """Add ``secret_spans``, with each finding's kind and zero-based code point range ``[start, end)``.

    Spans are ordered by start, then by the order of ``parts``. Spans of different kinds may overlap.
    Null or empty text has no spans.

    Args:
        whole_kinds: kinds whose span covers the full match, such as an assignment including its name,
            rather than only the pattern's ``group``. This does not affect which matches are reported.
    """
    kinds = lit([part.kind for part in parts])
    use_full_match = get(kinds, "part").isin(*whole_kinds)
    start = when(use_full_match, col("match_start")).otherwise(col("start"))
    sorted_spans = sort_array(collect_list(struct(start.alias("start"), "part", "end")))
    spans = transform(
        sorted_spans,
        lambda span: struct(get(kinds, span["part"]), span["start"], span["end"]),
    )
    findings = (
        find_secrets(docs, parts, reach)
        .groupBy("doc")
        .agg(spans.cast(SPANS_TYPE).alias("spans"))
    )
    empty_spans = array().cast(SPANS_TYPE)
    return join_findings(
        docs,
        findings,
        lambda doc_findings: {
            "secret_spans": coalesce(doc_findings["spans"], empty_spans)
        },
    )


def redact_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = MAX_PAIR_DISTANCE,
    marker: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Return all rows, with each merged range of findings in ``text`` replaced by ``marker``.

    Rows without findings, including those with null text, are unchanged. In redacted rows,
    ``length_column``, if given, is set to the new text length.
    """

    def build_redacted_columns(findings: Column) -> dict[str, Column]:
        def redact_ranges(chars: Column) -> Column:
            def slice_text(start: Column, length: Column) -> Column:
                return array_join(F.slice(chars, start, length), "")

            return array_join(
                map_range_gaps(findings["ranges"], size(chars), slice_text), marker
            )

        # Slicing a character array is linear in the slice length; ``substring`` scans from the start of the text.
        redacted_text = bind_once(split("text", ""), redact_ranges)
        updates = {
            "text": redacted_text,
            **({length_column: F.length(redacted_text)} if length_column else {}),
        }
        return {
            name: when(findings.isNull(), col(name)).otherwise(value)
            for name, value in updates.items()
        }

    return join_findings(
        docs, merge_ranges(find_secrets(docs, parts, reach)), build_redacted_columns
    )


def find_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = MAX_PAIR_DISTANCE,
) -> DataFrame:
    """Return one row per finding: ``doc``, ``part`` (index into ``parts``), ``start``, ``end``, ``match_start``.

    ``match_start`` is the start of the full match, which may precede the reported span.
    """

    def part_satisfies(predicate) -> Column:
        return col("part").isin(
            [index for index, part in enumerate(parts) if predicate(part)]
        )

    def explode_cells(df: DataFrame, margin: int) -> DataFrame:
        """Emit one row per cell (fixed-width bin of offsets) that the span overlaps when padded by ``margin``."""
        padded_start = col("start") - margin
        padded_end = col("end") + margin
        cells = sequence(
            floor(padded_start / (reach + 1)), floor(padded_end / (reach + 1))
        )
        return df.withColumn("cell", explode(cells))

    is_secret = part_satisfies(lambda part: part.role == SECRET)
    candidates = checkpoint_to_parquet(_find_candidate_matches(docs, parts)).withColumn(
        "secret", is_secret
    )
    is_weak = part_satisfies(lambda part: part.weak)
    weak_matches = explode_cells(candidates.where(is_weak), reach).alias("weak")
    all_matches = explode_cells(candidates, 0).alias("other")
    # Including the cell in the join key keeps the pair count linear in the number of candidates per document.
    join_condition = expr(
        "weak.doc = other.doc AND weak.scope = other.scope AND weak.cell = other.cell "
        "AND weak.secret <> other.secret "
        f"AND greatest(other.start - weak.end, weak.start - other.end) BETWEEN 0 AND {reach:d}"
    )
    output_columns = ["doc", "part", "start", "end", "match_start"]
    linked_matches = (
        weak_matches.join(all_matches, join_condition, "left_semi")
        .select(output_columns)
        .distinct()
    )
    return candidates.where(~is_weak).select(output_columns).unionByName(linked_matches)


def _find_candidate_matches(
    docs: DataFrame, parts: Sequence[CredentialPattern]
) -> DataFrame:
    """Return the span and scope of every match, skipping documents that cannot produce a finding."""

    def extract_matches(part_index: int, part: CredentialPattern) -> Column:
        """Return each match's length, its span's length, and the distance from the previous match's end to its own."""
        pattern = lit(part.pattern)
        zipped_matches = arrays_zip(
            split("text", part.pattern).alias("gap"),
            regexp_extract_all("text", pattern, 0).alias("match"),
            regexp_extract_all("text", pattern, part.group).alias("span"),
        )

        def build_match_struct(entry: Column, ordinal: Column) -> Column:
            advance = F.length(entry["gap"]) + F.length(entry["match"])
            fields = {
                "part": lit(part_index),
                "ordinal": ordinal,
                "advance": advance.cast("long"),
            }
            fields |= {"size": F.length(entry["span"]), "shortest": lit(part.shortest)}
            fields |= {"match_size": F.length(entry["match"])}
            return struct(*(value.alias(name) for name, value in fields.items()))

        return transform(zipped_matches, build_match_struct)

    prefilters = [
        col("text").rlike(part.pattern)
        for part in parts
        if part.role == SECRET or not part.weak
    ]
    is_candidate = reduce(operator.or_, prefilters, lit(False))
    candidate_docs = docs.where(is_candidate).select(
        document_key().alias("doc"), "text"
    )
    match_structs = concat(
        *(
            extract_matches(index, part)
            for index, part in enumerate([*parts, _SCOPE_BREAK])
        )
    )
    matches = (
        candidate_docs.select("doc", inline(match_structs))
        .where("advance IS NOT NULL")
        .distinct()
    )

    doc_window = Window.partitionBy("doc")
    is_break = col("part") == len(parts)
    part_window = Window.partitionBy("doc", "part").orderBy("ordinal")
    with_end = matches.withColumn("end", F.sum("advance").over(part_window))
    with_start = with_end.where("size >= shortest").withColumn(
        "start", col("end") - col("size")
    )
    with_scope = with_start.withColumn(
        "scope", count_if(is_break).over(doc_window.orderBy("start"))
    )
    match_start = (col("end") - col("match_size")).alias("match_start")
    return with_scope.where(~is_break).select(
        "doc", "scope", "part", "start", "end", match_start
    )
