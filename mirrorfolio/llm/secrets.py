"""Secret scan with linking of credentials that come in several parts.

Some secrets speak for themselves: assignments to password-like names, cloud access ids and long
hexadecimal runs. Others are only suspicious: account names, short passwords, random-looking
words, service addresses. Those *weak* parts are reported only where parts that complete them lie
in the same block of the text or within ``REACH`` characters: a secret with an identifier, an
identifier with a secret, an endpoint with both. The interval join behind that runs inside each
text on parts sorted by position.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

REACH = 200
WIDE_GAP = 80  # blanks that part blocks as an empty line does

BASE_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("identifier", "secret", "endpoint")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_IDENTIFIER = re.compile(r"""(?<![A-Za-z])(?:user(?:_?name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@+-]{2,})""", re.A | re.I)
_ASSIGNED = re.compile(r"""(?:password|passwd|passphrase|(?<![A-Za-z])(?:pwd|pass)|secret|token|(?:api|access|account|private)[_-]?key)["']?\x20*[:=]\x20*(?:"[^"\n]+"|'[^'\n]+'|[^\s"'<>,;&]+)""", re.A | re.I)
_LOGIN = re.compile(r"""://([^\s/:@"'<>]+):([^\s/"'<>]+)@""")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_ENDPOINT = re.compile(r"""(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+|(?<![A-Za-z])(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]+(?::[0-9]+)?""", re.A | re.I)
_MIXED = (re.compile(r"[0-9]"), re.compile(r"[a-z]"), re.compile(r"[A-Z]"))
_INTERLEAVED = re.compile(r"[0-9][A-Za-z]+[0-9]|[A-Za-z][0-9]+[A-Za-z]")
_BLANKS = re.compile(r"\s{2,}")
_SECTION = re.compile(r"^[\x20\t]*\[+[A-Za-z][\w\x20.:\"/-]*\]+[\x20\t\r]*$", re.M)
_SETTING = re.compile(r"""[\x20\t]*(?:[#;<{}\[\]]|//|(?:export\x20|-\x20)?["']?[\w.-]+["']?[\x20\t]*[:=])""")


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of secrets that need no further evidence."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def block_starts(text: str) -> list[int]:
    """Where the blocks of a text begin, but for the first.

    Empty lines and wide gaps part blocks, but not where settings or comments stand on both
    sides. A section head like ``[name]`` begins a block too.
    """
    starts, last = [m.start() for m in _SECTION.finditer(text)], 0
    for gap in _BLANKS.finditer(text):
        if gap[0].count("\n") > 1 or len(gap[0]) >= WIDE_GAP:
            line = max(last, text.rfind("\n", last, gap.start()) + 1)
            if not (_SETTING.match(text, line, gap.start()) and _SETTING.match(text, gap.end())):
                starts.append(gap.end())
            last = gap.end()
    return sorted(starts)


def weak_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of parts that are no secret by themselves; those of a kind do not overlap."""
    logins = list(_LOGIN.finditer(text))
    names = _apart([m.span() for m in _IDENTIFIER.finditer(text)] + [m.span(1) for m in logins])
    runs = [m.span() for m in _RANDOM.finditer(text) if _INTERLEAVED.search(m[0]) or all(p.search(m[0]) for p in _MIXED)]
    keys = [m.span() for m in _ASSIGNED.finditer(text)] + [m.span(2) for m in logins] + [r for r in runs if _free(names, *r)]
    found = {"identifier": names, "secret": _apart(keys), "endpoint": [m.span() for m in _ENDPOINT.finditer(text)]}
    return [(*span, kind) for kind, spans in found.items() for span in spans]


def _apart(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans by start, without those that begin inside an earlier one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if not out or out[-1][1] <= start:
            out.append((start, end))
    return out


def _free(apart: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether none of the spans, which do not overlap and are sorted, reaches into start:end."""
    before = bisect_left(apart, (end,))
    return not before or apart[before - 1][1] <= start


def linked_spans(text: str, base: list[tuple[int, int, str]], reach: int = REACH) -> list[tuple[int, int, str]]:
    """Weak parts that complementary parts complete in the same block or within ``reach`` characters.

    Parts that overlap a base span are that span; base spans count as parts of their role.
    """
    weak = weak_spans(text)
    if not weak:
        return []
    taken = sorted(base)
    ends = list(accumulate((e for _, e, _ in taken), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(taken, (end,))
        return not before or ends[before - 1] <= start

    weak = [w for w in weak if free(*w[:2])]
    parts = {role: sorted((s, e) for s, e, kind in weak if kind == role) for role in WEAK_KINDS}
    parts["identifier"] = sorted(parts["identifier"] + [(s, e) for s, e, kind in base if kind == "access"])
    parts["secret"] = sorted(parts["secret"] + [(s, e) for s, e, kind in base if kind != "access"])
    if not parts["identifier"] or not parts["secret"]:
        return []
    starts = block_starts(text)
    blocks = {role: {bisect_right(starts, s) for s, _ in spans} for role, spans in parts.items()}
    reached = {role: list(accumulate((e for _, e in spans), max)) for role, spans in parts.items()}

    def near(role: str, start: int, end: int) -> bool:
        """Whether a part of ``role`` is in the block of start or reaches into [start - reach, end + reach]."""
        if bisect_right(starts, start) in blocks[role]:
            return True
        begun = bisect_left(parts[role], (end + reach + 1,))
        return begun > 0 and reached[role][begun - 1] >= start - reach

    needs = {"secret": ("identifier",), "identifier": ("secret",), "endpoint": ("identifier", "secret")}
    return [w for w in weak if all(near(role, *w[:2]) for role in needs[w[2]])]


def written(spans: list[tuple[int, int, str]], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` by start, then in the order of ``kinds``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], kinds.index(s[2]), s[1])))


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Per row of ``docs`` (doc_id, text), the secrets in its whole text.

    Returns doc_id; n_assign, n_access and n_hex; base_sha256, the digest of these base spans as
    written by ``written``; spans, all spans with the linked weak parts; n_linked. Positions count
    characters, the end is exclusive. Null counts as empty. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                base = base_spans(text or "")
                linked = linked_spans(text or "", base, reach)
                kinds = [kind for _, _, kind in base]
                rows.append([*map(kinds.count, BASE_KINDS), hashlib.sha256(written(base, BASE_KINDS).encode()).hexdigest(), written(base + linked, BASE_KINDS + WEAK_KINDS), len(linked)])
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns], names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_linked"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_linked long")
