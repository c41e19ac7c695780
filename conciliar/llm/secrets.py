"""Secrets in texts: known shapes, plus literals assigned to sensitive names."""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))
# The kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "named")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# A private key's block up to its end mark, or as far as its lines go where that is missing; line ends may be escaped.
KEY_BLOCK = re.compile(
    r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:(?!-----BEGIN ).)*?-----END (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----|(?:(?:\s|\\[nr])*[A-Za-z0-9+/=]{16,})+)",
    re.DOTALL,
)

SEPARATOR = re.compile(r"[:=]")
# What stands before a separator, read backwards from it to the name's first letter.
NAME = re.compile(r"""\n?:?[ \t]*\]?["'`]?([A-Za-z0-9_.-]*[A-Za-z_])""")
# A value without quotes ends at white space, a quote or a bracket, or where a fifth separator would follow, so that a
# line of nothing but separators is still read in one pass.
BARE = r"""[^\s"'`,;#(){}\[\]<>:=]++"""
VALUE = re.compile(rf"""[=>]?[ \t]*(?:"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*+)`|((?::*{BARE}(?:[:=]++{BARE}){{0,3}}+=*)))""")
VALUE_AHEAD = re.compile(r"""[=>]?[ \t]*:*[^\s,;#(){}\[\]<>:=]""")
WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
PLACEHOLDER = re.compile(r"\$\{|\{\{|%\(|example|changeme|placeholder|your[_-]|x{4,}|\*{3,}", re.IGNORECASE)
# How much a word of the target's name says that its literal is a secret.
SENSITIVE = {
    "password": 3.0, "passwd": 3.0, "passphrase": 3.0, "pwd": 3.0, "secret": 3.0, "credential": 3.0, "credentials": 3.0,
    "apikey": 3.0, "token": 2.5, "private": 1.5, "access": 1.0, "auth": 1.5, "api": 1.0, "key": 1.5, "signing": 1.0, "encryption": 1.0,
}
MIN_SCORE = 5.0


def _names(text: str) -> dict[str, list[int]]:
    """The names of source and configuration syntax, each with the places where a value is assigned to it."""
    found: dict[str, list[int]] = {}
    backwards = text[::-1]
    for sep in SEPARATOR.finditer(text):
        name = NAME.match(backwards, len(text) - sep.start())
        if name and VALUE_AHEAD.match(text, sep.end()):
            found.setdefault(name[1][::-1], []).append(sep.end())
    return found


def _literal_score(value: str) -> float:
    """Up to 4 for a random-looking literal, 2 for a passphrase; below 0 for one that can't be a secret.

    Literals with white space are passphrases if they have four words or
    more, or a word that mixes letters and digits; others are plain labels.
    """
    if len(value) < 8 or len(set(value)) < 4 or PLACEHOLDER.search(value):
        return -9.0
    if re.search(r"\s", value):
        return 2.0 if sum(w.isalpha() for w in value.split()) >= 4 or re.search("[A-Za-z][0-9]|[0-9][A-Za-z]", value) else -9.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    classes = sum(bool(re.search(c, value)) for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(4.0, entropy / 2 + classes / 2)


def named_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through constants.

    An unquoted value that is itself an assigned name is a reference: its
    literals take on the name it is assigned to as well.
    """
    names = _names(text)
    targets: dict[tuple[int, int], float] = {}
    seen: dict[str, float] = {}
    todo = []
    for name in names:
        weight = sum(SENSITIVE.get(w, 0.0) for w in {w.lower() for w in WORDS.findall(name)})
        if weight:
            todo.append((name, weight))
    while todo:
        name, weight = todo.pop()
        if seen.get(name, 0.0) >= weight:
            continue
        seen[name] = weight
        for value in filter(None, (VALUE.match(text, at) for at in names[name])):
            literal, bare = value[value.lastindex], value.lastindex == 4
            if bare and literal in names:
                todo.append((literal, weight))
            elif weight + _literal_score(literal) >= MIN_SCORE:
                targets[value.span(value.lastindex)] = weight
    return sorted(targets)


def secret_spans(text: str | None) -> list[dict]:
    """All spans of secrets in ``text`` by start, then kind; positions are code points, end exclusive."""
    if not text:
        return []
    found = [("access", *m.span()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    keys = [("named", *m.span()) for m in KEY_BLOCK.finditer(text)] if "PRIVATE KEY" in text else []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        taken = [(s, e) for _, s, e in found + keys]
        found += [("named", s, e) for s, e in named_literals(text) if not any(a <= s and e <= b for a, b in taken)]
    found += keys
    found.sort(key=lambda x: (x[1], KINDS.index(x[0])))
    return [{"kind": k, "start": s, "end": e} for k, s, e in found]


@F.pandas_udf(SPANS)
def _spans(texts: pd.Series) -> pd.Series:
    return pd.Series([secret_spans(t) for t in texts], dtype=object)


@F.pandas_udf(StringType())
def _redacted(texts: pd.Series) -> pd.Series:
    return pd.Series([redact(t) for t in texts], dtype=object)


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """``text`` with every span of secrets replaced by ``mark``; overlapping spans become one."""
    out, end = [], 0
    for span in secret_spans(text):
        if span["start"] >= end:
            out += [text[end : span["start"]], mark]
        end = max(end, span["end"])
    return "".join([*out, text[end:]]) if out else text


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of the secrets in each row's whole text.

    Known shapes are matched as they are: ``assign`` (a secret-like name
    with a value of 12 or more characters), ``access`` (cloud access key
    ids) and ``hex`` (runs of 16 or more hex digits). ``named`` adds the
    literals that source or configuration syntax assigns to a sensitive
    name, also through other constants, where no known shape covers them
    whole, and the blocks of private keys.
    Null and empty texts have no spans; every row is kept; documents are
    read once and not shuffled.
    """
    return docs.select("doc_id", _spans("text").alias("spans"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a mark and ``n_chars``, if present, counted anew."""
    out = docs.withColumn("text", _redacted("text"))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out
