"""Find secrets: three fixed patterns plus strings that compress badly in a sensitive context."""

from __future__ import annotations

import bisect
import hashlib
import re
from functools import partial
from pydoc_data import topics

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.batches import score_texts

#: In the order in which equal starts are listed; "novel" is what the compression test adds.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Words that make a nearby random string suspicious.
SENSITIVE = ("passw", "secret", "token", "api", "credential", "auth", "bearer", "private", "pwd", "akia")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]+")
#: Changes of case for each letter: about 0.5 in random letters, under 0.3 in names like AbstractProxyFactory.
CASE_CHANGES = 0.35
#: Not the signs that pad the end of a value.
INNER_EQUALS = re.compile("=+(?=[^=])")
#: Where the words of a name meet.
WORD_ENDS = re.compile(r"(?<=[a-z])(?=[A-Z])|[_/+.=-]+")
#: Characters of a candidate in one compressed block: too few for zstandard to code single letters shorter.
BLOCK = 48

#: Identifiers and fragments of ordinary code and configuration; what they spell is not novel.
IDENTIFIERS = (
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 "
    "configuration_password_field access_token_expires refresh_token_endpoint authentication_required "
    "authorization_header client_secret_value private_key_path public_key_file api_key_name "
    "application_settings environment_variable connection_string database_username database_host "
    "getElementById addEventListener toString valueOf hasOwnProperty constructor prototype "
    "import export function return const static public private protected class interface implements "
    "def self None True False null undefined exception_handler request_response content_type "
    "example placeholder changeme your_token_here your_api_key_here xxxxxxxxxxxxxxxx ----------------"
)

SCHEMA = (
    "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
    "secrets array<struct<kind:string,start:int,end:int,text:string>>"
)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind index, end) of the fixed patterns, in listing order."""
    folded = text.lower()
    found = []
    if any(word in folded for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def spelled(text: str) -> str:
    """*text* in lower case, with the words of names apart."""
    return WORD_ENDS.sub(" ", text).lower()


class NoveltyScan:
    """Marginal compressed size of a candidate within its surroundings.

    The compressor is primed with half a million characters of prose and code,
    the language reference that comes with Python, and with the text around the
    candidate.  Words and names found there cost little; a random string costs
    at least as many bytes as it has.
    """

    def __init__(self, context: int, least_share: float, shortest: int) -> None:
        known = spelled("\n".join(topics.topics[name] for name in sorted(topics.topics)) + IDENTIFIERS).encode("utf-8")
        dictionary = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=3)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False)
        # Known text opens each block, since a block that saves next to nothing is stored as it is.
        self.opening = known[:100]
        self.context, self.least_share, self.shortest = context, least_share, shortest

    def novel(self, text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        folded = text.lower() if text.isascii() else "".join(c.lower() if c < "\x80" else c for c in text)
        marks = sorted(m.start() for word in SENSITIVE for m in re.finditer(word, folded))
        found = []
        for m in CANDIDATE.finditer(text):
            if m.end() - m.start() < self.shortest:
                continue
            # In NAME=value the value is the secret and the name belongs to its surroundings.
            value = m.start() + max((x.end() for x in INNER_EQUALS.finditer(m[0])), default=0)
            for start in sorted({value, m.start()}, reverse=True):
                before, after = bisect.bisect_right(marks, start) - 1, bisect.bisect_left(marks, m.end())
                near = before >= 0 and start - marks[before] <= self.context or after < len(marks) and marks[after] - m.end() <= self.context
                if m.end() - start < self.shortest or not near:
                    continue
                if any(begin < m.end() and start < end for begin, _, end in taken):
                    continue
                if self.is_novel(self.surroundings(text, start, m.end()), text[start : m.end()]):
                    found.append((start, 3, m.end()))
                    break
        return found

    def surroundings(self, text: str, start: int, end: int) -> str:
        """The text on both sides, without copies of what stands between: a secret said twice is still one."""
        reach, candidate = self.context + end - start, text[start:end]
        before = text[max(0, start - reach) : start].replace(candidate, " ")
        return before[-self.context :] + " " + text[end : end + reach].replace(candidate, " ")[: self.context]

    def is_novel(self, around: str, candidate: str) -> bool:
        """Nearly every byte is new to the compressor, which a rare word or a plain number can be too.

        So letters alone must also change their case more often than joined words do.
        """
        if not any(c.isalpha() for c in candidate):
            return False
        if candidate.isalpha() and sum(a.isupper() != b.isupper() for a, b in zip(candidate, candidate[1:])) < CASE_CHANGES * len(candidate):
            return False
        return self.marginal_bytes(around, candidate) >= self.least_share * len(candidate)

    def marginal_bytes(self, around: str, candidate: str) -> int:
        """Bytes that the candidate adds, in blocks of its own, to the compressed surroundings."""
        stream = self.compressor.compressobj()

        def block(data: bytes) -> int:
            return len(stream.compress(data)) + len(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))

        block(spelled(around).encode("utf-8", "replace"))
        # The first time it costs more to say where the opening stands.
        block(self.opening)
        empty, data = block(self.opening), spelled(candidate).encode()
        return sum(block(self.opening + data[at : at + BLOCK]) - empty for at in range(0, len(data), BLOCK))


def _build(context: int, least_share: float, shortest: int):
    scan = NoveltyScan(context, least_share, shortest)

    def score(texts: list[str]) -> dict[str, list]:
        rows: dict[str, list] = {name: [] for name in ("n_assign", "n_access", "n_hex", "base_sha256", "spans", "secrets")}
        for text in texts:
            base = base_spans(text)
            folded = text.lower()
            added = scan.novel(text, base) if any(word in folded for word in SENSITIVE) else []
            written = lambda spans: ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)
            spans = sorted(base + added)
            for k in range(3):
                rows[f"n_{KINDS[k]}"].append(sum(kind == k for _, kind, _ in base))
            rows["base_sha256"].append(hashlib.sha256(written(base).encode()).hexdigest())
            rows["spans"].append(written(spans))
            rows["secrets"].append([{"kind": KINDS[k], "start": s, "end": e, "text": text[s:e]} for s, k, e in spans])
        return rows

    return score


def find_secrets(docs: DataFrame, text: str = "text", context: int = 48, least_share: float = 0.95, shortest: int = 16) -> DataFrame:
    """*docs* with the secrets of each whole text.

    Adds ``n_assign``, ``n_access``, ``n_hex`` (fixed patterns), ``base_sha256``
    (digest of their spans), ``spans`` and ``secrets`` (all spans, with text).
    A candidate of *shortest* or more characters with a sensitive word within
    *context* characters is reported when compressing it with its
    surroundings takes at least *least_share* more bytes a character.  Of NAME=value
    the value is measured, and the name can be the sensitive word.  Digits alone
    and letters of one case are never reported, since numbers and rare words
    compress as badly as random ones.

    Null and empty texts hold no secrets.  Repeated rows are scanned alike.
    """
    found = docs.withColumn("_found", score_texts(F.col(text), SCHEMA, partial(_build, context, least_share, shortest)))
    names = ("n_assign", "n_access", "n_hex", "base_sha256", "spans", "secrets")
    return found.withColumns({name: F.col("_found")[name] for name in names}).drop("_found")
