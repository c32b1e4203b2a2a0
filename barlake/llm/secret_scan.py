"""Detect credentials in text: prefilter by keyword, match regexes at the hits, verify checksums."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm import checksums
from barlake.llm.frames import with_small_arrow_batches, null_to_empty

# Sentinel keyword that matches the start of any run of 16 or more lowercase hex digits.
HEX_RUN = "0" * 16

_HEX_MASK_TABLE = bytes(
    ord("0" if chr(code) in "0123456789abcdef" else " ") for code in range(256)
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret. ``pattern`` is tried at each case-insensitive keyword hit.

    A match is accepted if its last capture group (or the whole match, if there are no groups) has
    at least ``min_length`` characters and passes ``checksum``. Non-ASCII characters are replaced
    with question marks before matching.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 0
    checksum: Callable[[str], bool] | None = None

    def accepts(self, match: re.Match) -> bool:
        """Return whether a regex match passes length and checksum validation."""
        secret = match[match.re.groups]
        return len(secret) >= self.min_length and (
            not self.checksum or self.checksum(secret)
        )


# Secrets detected by pattern alone, with no checksum to verify.
PATTERN_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", (HEX_RUN,), r"[0-9a-f]+", min_length=16),
)

# Published formats that include a checksum.
CHECKSUM_RULES = (
    Rule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_([A-Za-z0-9]{36})\b",
        checksum=checksums.crc32_in_base62,
    ),
    Rule(
        "npm_token",
        ("npm_",),
        r"\bnpm_([A-Za-z0-9]{36})\b",
        checksum=checksums.crc32_in_base62,
    ),
    Rule(
        "grafana_token",
        ("glsa_",),
        r"\bglsa_[A-Za-z0-9]{32}_[0-9a-f]{8}\b",
        checksum=checksums.crc32_in_hex,
    ),
    Rule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        rf"\bAGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}\b",
        checksum=checksums.bech32,
    ),
    Rule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{checksums.BASE58}]{{107}}\b",
        checksum=checksums.base58check,
    ),
    Rule("card", (HEX_RUN,), r"\b[2-6][0-9]{15}\b", checksum=checksums.luhn),
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = PATTERN_RULES + CHECKSUM_RULES
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every secret in ``text``.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start, then by rule.
    Each rule finds its leftmost non-overlapping matches first and validates them afterwards;
    spans from different rules may overlap. Null or empty text yields an empty array. All rows,
    including duplicates, are preserved, and an existing ``secrets`` column is replaced.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(rules)
        for texts in batches:
            yield pa.array([scanner.spans(text.as_py()) for text in texts], _SPANS_TYPE)

    return with_small_arrow_batches(docs).withColumn(
        "secrets", find_secrets(null_to_empty("text"))
    )


class _Scanner:
    """Scans text using one Aho-Corasick automaton for all keywords and a compiled regex per rule."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = [(rule, re.compile(rule.pattern)) for rule in rules]
        self._automaton = ahocorasick.Automaton()
        for keyword in {word.lower() for rule in rules for word in rule.keywords} - {
            HEX_RUN
        }:
            self._automaton.add_word(keyword, keyword)
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        text = text.encode("ascii", "replace").decode()
        hits, spans = self._hits(text), []
        for rule, pattern in self._rules if hits else ():
            last_match_end = 0
            for start in sorted(
                start for word in rule.keywords for start in hits[word.lower()]
            ):
                if start >= last_match_end and (match := pattern.match(text, start)):
                    last_match_end = match.end()
                    if rule.accepts(match):
                        spans.append((rule.kind, start, last_match_end))
        return sorted(spans, key=lambda span: span[1])

    def _hits(self, text: str) -> dict[str, list[int]]:
        """Map each keyword to the start offsets of its occurrences."""
        hits = defaultdict(list)
        for end_index, keyword in (
            self._automaton.iter(text.lower()) if self._automaton else ()
        ):
            hits[keyword].append(end_index + 1 - len(keyword))
        hex_mask = text.encode().translate(_HEX_MASK_TABLE) + b" "
        hex_run = HEX_RUN.encode()
        end = 0
        while (start := hex_mask.find(hex_run, end)) >= 0:
            hits[HEX_RUN].append(start)
            end = hex_mask.find(b" ", start)
        return hits
