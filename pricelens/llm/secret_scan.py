"""Secrets in texts: known formats, and strings that compression finds novel.

Three formats are found by pattern: values assigned to a password, secret, token
or API key; access key identifiers; and long runs of hexadecimal digits.  For
other long strings near sensitive words, a zstandard compressor primed with
common identifiers compresses the surrounding text without and with the string.
A string that adds nearly as many bytes as random characters of its alphabet
would is a secret; names and words are cheap, as the compressor knows their like.
A secret goes on over the lines of a key that follow it directly.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "novel")


def _either_case(word: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


_ASSIGN = re.compile("(" + "|".join(map(_either_case, ("password", "passwd", "secret", "token", "api_?key")))
                     + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_SENSITIVE = re.compile(r"(?i)(?:key|secret|token|passw|passphrase|auth|credential|bearer|private|signature)")
_SHORTEST = 16
_STRING = re.compile(rf"[A-Za-z0-9+/_-]{{{_SHORTEST},}}={{0,2}}")
#: Long words that the compressor doesn't know add up to so many more bytes a character than ``least``.  Random letters
#: add more still, so this decides for strings without digits.
_WORDS_ADD = 0.15
#: A whole line of a key after a line break, which may be written as an escape.
_NEXT_LINE = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*([A-Za-z0-9+/_-]+={0,2})(?=[\x20\t]*(?:[\r\n\\\"']|\Z))")
_KEY_ENDS = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*-----END")
#: A string counts as near a sensitive word if it starts within so many characters.
_NEAR = 48
_AROUND = 200
#: Common names in code and settings, which prime the compressor.
IDENTIFIERS = ("access_key access_token account admin api_key api_secret application args auth authorization base64 bearer bucket "
               "callback certificate class client_id client_secret config connection const content cookie credentials database "
               "default description development encoding endpoint environment error example export false function header host "
               "https://www.example.com/index.html identifier import index instance integer interface key length localhost "
               "message method module name null number object option options organization package parameter passphrase password "
               "placeholder private_key production project property public_key refresh_token repository request response return "
               "secret secret_key security self server service session session_id settings signature staging string system "
               "template timestamp token true undefined update user username value version webhook workspace "
               "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ")


class Novelty:
    """Bytes that a string adds to its surroundings, for each of its characters."""

    def __init__(self, identifiers: str) -> None:
        words = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compressor = zstandard.ZstdCompressor(level=19, dict_data=words, write_content_size=False)

    def __call__(self, text: str, start: int, end: int) -> float:
        before, after = text[max(0, start - _AROUND):start], text[end:end + _AROUND]
        without, whole = ((before + middle + after).encode("utf-8", "replace") for middle in ("", text[start:end]))
        return (len(self._compressor.compress(whole)) - len(self._compressor.compress(without))) / (end - start)

    def is_secret(self, text: str, start: int, end: int, least: float) -> bool:
        """Whether the string adds ``least`` bytes a character, or what sets it apart from long words if it has no digit."""
        return self(text, start, end) >= least + (0 if re.search("[0-9]", text[start:end]) else _WORDS_ADD)


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the known formats, in order of start and then of ``KINDS``."""
    low = text.lower()
    found = []
    if any(name in low for name in _NAMES):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _end_of_key(text: str, start: int, end: int, novelty: Novelty, least: float) -> int:
    """Where the key whose first line is ``start`` to ``end`` ends.

    Lines as long as the first belong to it, and a shorter last one after them
    or before an end mark.  Any other line has to be novel itself.
    """
    length, lines = end - start, 1
    while line := _NEXT_LINE.match(text, end):
        size = line.end(1) - line.start(1)
        full = size >= 16 and abs(size - length) <= 1
        last = size < length and (lines > 1 or _KEY_ENDS.match(text, line.end()))
        if not (full or last or size >= 16 and novelty.is_secret(text, *line.span(1), least)):
            break
        end, lines = line.end(), lines + 1
        if not full:
            break
    return end


def novel_strings(text: str, known: list[tuple[int, int, str]], novelty: Novelty, least: float) -> list[tuple[int, int, str]]:
    """Spans of long strings near sensitive words that add ``least`` bytes a character, with the key lines that follow.

    Of a string in a ``known`` format, only the lines that follow are listed.
    """
    found = []
    upto = 0
    starts, ends = [a for a, _, _ in known], [0, *accumulate((b for _, b, _ in known), max)]
    for word in _SENSITIVE.finditer(text):
        at, limit = max(upto, word.end()), word.end() + _NEAR + _SHORTEST
        # a string that starts near the word has its first characters before the limit; it may go on beyond
        while at < limit and (begin := _STRING.search(text, at, limit)):
            m = _STRING.match(text, begin.start())
            listed = ends[bisect_left(starts, m.end())] > m.start()
            upto = at = m.end()
            if listed or novelty.is_secret(text, *m.span(), least):
                upto = at = _end_of_key(text, *m.span(), novelty, least)
                if not listed or upto > m.end():
                    found.append((m.end() if listed else m.start(), upto, "novel"))
    return found


def scan_secrets(docs: DataFrame, identifiers: str = IDENTIFIERS, least: float = 0.6) -> DataFrame:
    """(doc_id, found) for each row of ``docs`` (doc_id, text).

    ``found`` lists (start, end, kind) in code points with the end excluded, by
    start and then kind.  Null and empty texts have none.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        novelty = Novelty(identifiers)
        for batch in batches:
            rows = []
            for text in batch["text"].fillna(""):
                known = known_secrets(text)
                spans = sorted([*known, *novel_strings(text, known, novelty, least)], key=lambda s: (s[0], KINDS.index(s[2])))
                rows.append([{"start": a, "end": b, "kind": kind} for a, b, kind in spans])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": rows})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(
        scan, "doc_id long, found array<struct<start: long, end: long, kind: string>>")


def mask_secrets(docs: DataFrame, mask: str = "[secret]", identifiers: str = IDENTIFIERS, least: float = 0.6) -> DataFrame:
    """``docs`` with ``mask`` in place of every secret in text, and n_chars, if there, to match.

    Other columns and texts without secrets stay as they are.
    """
    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        novelty = Novelty(identifiers)

        def clean(text: str) -> str:
            known = known_secrets(text)
            parts, upto = [], 0
            for start, end, _ in sorted([*known, *novel_strings(text, known, novelty, least)]):
                if start >= upto:
                    parts += [text[upto:start], mask]
                upto = max(upto, end)
            return "".join(parts) + text[upto:]

        for texts in batches:
            yield texts.map(clean, na_action="ignore")

    changed = docs.withColumn("text", masked("text"))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed
