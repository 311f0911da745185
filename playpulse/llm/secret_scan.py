"""Find leaked credentials in text, with a random forest that removes false findings.

Candidates are long runs of the characters that keys and tokens are made of, and
values of any length and characters that are given to a name such as "password".
The forest looks at a candidate's length, make-up, letter transitions, dictionary
coverage, path parts, name and neighbouring words.  It is trained on labelled
findings.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.batches import small_batches
from playpulse.llm.trees import Trees, read_trees
from playpulse.sources.workspace import shared_dir

CANDIDATE = re.compile(r"[A-Za-z0-9+/=_.~-]{12,}")
_SIGN = re.compile("[=:]")
#: Names of credentials; the short ones also end other words, such as "monkey".
_NAME = r"(?:(?i:(passphrase|passwd|password|pwd)|apikey|credential|secret|token)|(?:\b|_|(?<=\d))(?i:access|api|auth|authorization|key|private)|(?<=[a-z])(?:Auth|Key))s?[\d_]*[\"'`\])]*[ \t]*"
_ENDS_IN_NAME = re.compile(_NAME + "$")
_GIVEN = r"[=:][=>]?[ \t]*(?:(?i:basic|bearer|token)[ \t]+)?"
_VALUE = re.compile(_GIVEN + r"""(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|["']?((?:(?!&\w+=|</)\S)+))""")
#: A call or a look-up in program code, such as a setting's.
_LOOKUP = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)*[\[(]")
#: What ends the text around a value without quotes.
_CLOSING = ".,;:)]}\"'`"
_NAMED = re.compile(_NAME + _GIVEN + "[\"']?$")
_WORD = re.compile(r"[a-z]+")
_CONTEXT = 40
#: Words that stand before credentials, and before long values that are no credentials.
SECRET_WORDS = frozenset("access api apikey auth authorization bearer credential key passphrase passwd password private pwd secret token".split())
PLAIN_WORDS = frozenset("build checksum commit date digest doi etag file hash href http https id isbn md5 order path phone ref sha sha1 sha256 url uuid version".split())
REPLACEMENT = "<secret>"


@dataclass(frozen=True)
class Vocabulary:
    """Common words, and how likely each letter follows another in them."""

    words: frozenset[str]
    transitions: np.ndarray

    def coverage(self, letters: str) -> float:
        """Share of the letters that common words of four or more letters cover, longest first from the left."""
        covered = at = 0
        while at < len(letters):
            size = next((n for n in range(min(12, len(letters) - at), 3, -1) if letters[at : at + n] in self.words), 0)
            covered += size
            at += size or 1
        return covered / max(1, len(letters))

    def likelihood(self, letters: str) -> float:
        """Mean log-likelihood of the letters' transitions."""
        codes = np.frombuffer(letters.encode(), np.uint8) - 97
        return float(self.transitions[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else math.log(1 / 26)


def learn_vocabulary(docs: DataFrame, text: str = "text", size: int = 20_000) -> Vocabulary:
    """The ``size`` most frequent words of 2 to 12 letters, counted over all texts."""
    words = docs.select(F.explode(F.split(F.lower(text), "[^a-z]+")).alias("word")).where("length(word) between 2 and 12")
    shared_dir(docs.sparkSession)
    counted = words.groupBy("word").count().checkpoint()
    # A count that somewhat more words reach keeps what tasks send to the driver as small for any number of tasks.
    share = max(0.0, 1 - 3 * size / max(1, counted.count()))
    least = counted.agg(F.percentile_approx("count", share, 100_000)).first()[0] or 0
    common = counted.where(F.col("count") >= least).orderBy(F.desc("count"), "word").limit(size).collect()
    pairs = np.ones((26, 26))
    for row in common:
        codes = np.frombuffer(row["word"].encode(), np.uint8) - 97
        np.add.at(pairs, (codes[:-1], codes[1:]), row["count"])
    return Vocabulary(frozenset(r["word"] for r in common), np.log(pairs / pairs.sum(axis=1, keepdims=True)))


def features(before: str, value: str, after: str, vocabulary: Vocabulary) -> list[float]:
    """What the forest knows of a candidate and the text on both sides of it."""
    counts, size = Counter(value), len(value)
    letters = re.sub("[^a-z]", "", value.lower())
    neighbours = _WORD.findall(before.lower())[-3:]
    given = before.rstrip("\"' ").endswith(("=", ":"))
    named = _NAMED.search(before) if given else None
    return [
        min(size, 200),
        sum(map(str.isdigit, value)) / size,
        sum(map(str.isupper, value)) / size,
        sum(not c.isalnum() for c in value) / size,
        -sum(n / size * math.log2(n / size) for n in counts.values()),
        vocabulary.likelihood(letters),
        vocabulary.coverage(letters),
        value.count("/") + value.count("."),
        value.count("-") + value.count("_"),
        float(named is not None or any(w in SECRET_WORDS for w in neighbours)),
        float(any(w in PLAIN_WORDS for w in neighbours)),
        float(given),
        float(before[-1:] in "\"'" and after[:1] in "\"'" and bool(after)),
        0.0 if named is None else 2.0 if named[1] else 1.0,
        float(value.count(" ")),
        float(any(map(str.islower, value))) + any(map(str.isupper, value)) + any(map(str.isdigit, value)),
        float(value[:1] in "<$[{%*(") + (value[-1:] in ">]})*%"),
        float(_LOOKUP.match(value) is not None),
    ]


def candidates(text: str) -> list[tuple[int, int]]:
    """Places that could hold a credential, in page order and the longer first; they can lie in each other."""
    values = []
    for sign in _SIGN.finditer(text):
        at = sign.start()
        if _ENDS_IN_NAME.search(text, max(0, at - _CONTEXT), at) and (found := _VALUE.match(text, at)):
            start, end = found.span(found.lastindex)
            if found.lastindex == 3:
                end = start + len(found[3].rstrip(_CLOSING))
            if start < end:
                values.append((start, end))
    starts = sorted(start for start, _ in values)
    for run in CANDIDATE.finditer(text):
        # A run that goes on from a name into its value is no candidate besides the value.
        after = bisect_right(starts, run.start())
        if after == len(starts) or starts[after] >= run.end():
            values.append(run.span())
    return sorted(set(values), key=lambda span: (span[0], -span[1]))


@dataclass(frozen=True)
class Scanner:
    """A trained forest with the vocabulary that its features need."""

    forest: Trees
    vocabulary: Vocabulary
    least: float = 0.5

    def find(self, text: str | None) -> list[tuple[int, int, float]]:
        """``(start, end, probability)`` of the secrets in a text, in code points."""
        text = text or ""
        spans = candidates(text)
        if not spans:
            return []
        rows = [features(text[max(0, a - _CONTEXT) : a], text[a:b], text[b : b + 1], self.vocabulary) for a, b in spans]
        votes = self.forest.scores(np.array(rows)) / self.forest.weights.sum()
        found: list[tuple[int, int, float]] = []
        for (a, b), v in zip(spans, votes, strict=True):
            if v >= self.least and (not found or a >= found[-1][1]):
                found.append((a, b, float(v)))
        return found


def train_scanner(findings: DataFrame, vocabulary: Vocabulary, trees: int = 30, depth: int = 8) -> Scanner:
    """Fit the forest to labelled findings ``(before, value, after, is_secret)``."""

    @F.pandas_udf("array<double>")
    def described(before: pd.Series, value: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([features(*row, vocabulary) for row in zip(before, value, after, strict=True)])

    rows = findings.select(
        array_to_vector(described(*(F.coalesce(c, F.lit("")) for c in ("before", "value", "after")))).alias("features"),
        F.col("is_secret").cast("double").alias("label"),
    )
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featureSubsetStrategy="sqrt")
    return Scanner(read_trees(forest.fit(rows)), vocabulary)


def find_secrets(text: Column, scanner: Scanner) -> Column:
    """``array<struct<start, end, probability>>`` of each whole text; empty for null."""

    @F.pandas_udf("array<struct<start: int, end: int, probability: double>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b, "probability": p} for a, b, p in scanner.find(t)] for t in texts], dtype=object)

    return found(text)


def redact(text: Column, scanner: Scanner) -> Column:
    """Each text with its secrets replaced; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            for start, end, _ in reversed(scanner.find(text)):
                text = text[:start] + REPLACEMENT + text[end:]
            out.append(text)
        return pd.Series(out, dtype=object)

    return clean(text)


def example_findings(spark: SparkSession, vocabulary: Vocabulary, count: int = 8000) -> DataFrame:
    """Labelled findings to train on.  All values are made up at random; none is a real credential."""
    rng = np.random.default_rng(13)
    words = sorted(vocabulary.words) or ["word"]
    hexadecimal, letters = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    symbols = letters + "0123456789"

    def draw(alphabet: str, size: int) -> str:
        return "".join(alphabet[i] for i in rng.integers(0, len(alphabet), size))

    def pick(*values):
        return values[rng.integers(len(values))]

    def some_words(size: int) -> list[str]:
        return [words[i] for i in rng.integers(0, len(words), size)]

    def password() -> tuple[str, str]:
        word = some_words(1)[0]
        value = pick(
            draw(symbols + "!@#$%&*^?-_()[]{}+~|/,.;:", int(rng.integers(6, 24))),
            draw(symbols, int(rng.integers(6, 14))),
            pick(word, word.capitalize()) + str(rng.integers(10**4)) + pick("", "!", "#", "$", "@"),
            pick(word, word.capitalize()) + pick("!", "@", "#", "$", "&") + draw(symbols, int(rng.integers(2, 8))),
            pick(" ", "-").join(some_words(int(rng.integers(4, 7)))),
        )
        name = pick("password", "passwd", "pwd", "db_password", "passphrase", "DB_PASSWORD") if " " in value or rng.random() < 0.8 else pick("secret", "token", "api_key")
        return name + (pick(' = "', '="', '": "', ": '") if " " in value else pick(' = "', '": "', ": ", "=", " = ", "='")), value

    def secret() -> tuple[str, str]:
        if rng.random() < 0.4:
            return password()
        value = pick(
            draw(letters, int(rng.integers(16, 50))),
            draw(letters[26:], int(rng.integers(16, 50))),
            draw(hexadecimal, int(rng.choice([32, 40, 64]))),
            draw(symbols, int(rng.integers(20, 50))),
            draw(symbols + "+/", int(rng.integers(24, 64))) + "=",
            pick("sk_", "key-", "tok_", "pat_") + draw(symbols, int(rng.integers(16, 40))),
        )
        name = pick("api_key", "token", "secret", "password", "access key", "auth token", "private_key", "Authorization: Bearer")
        return pick(f'{name} = "', f"{name}: ", f"{name}=", f"{name} '", f"{name} "), value

    def no_credential() -> tuple[str, str]:
        """What else stands after a credential's name, and long runs without a digit."""
        parts = some_words(int(rng.integers(2, 5)))
        name = pick("password", "token", "secret", "key", "api_key", "access", "auth", "passwd")
        given = name + pick(": ", " = ", "=", ': "', '="')
        return [
            (given, parts[0]),
            (given, pick("none", "null", "true", "false", "required", "optional", "string", "None")),
            (given, pick("<{}>", "${{{}}}", "[{}]", "{{{{{}}}}}", "%{}%", "your_{}_here", "get_{}()", "self.{}", "config.{}").format("_".join(parts[:2])).rstrip(_CLOSING)),
            (name + pick(" = ", "=", ": "), pick("os.environ[{}", "env[{}", "config.get({}", "getenv({}", "{}(").format(pick('"', "'", "") + pick(str, str.upper)("_".join(parts[: rng.integers(1, 3)])))),
            (given, pick("*", "x", ".", "-") * int(rng.integers(3, 20))),
            (pick("token", "key", "access") + ": ", str(rng.integers(10**4))),
            (name + pick(': "', ' = "'), " ".join(parts).capitalize() + pick("", ".", "?", ":")),
            ("", pick("-", "=", ".", "_", "~", "-=", "/") * int(rng.integers(12, 80))),
            (pick("", "the ", "key "), pick("", "-", "_", ".", "/", "--", "...").join(parts + some_words(2))),
            (pick("", "the "), "".join(p.capitalize() for p in parts + some_words(1))),
            (pick("https:", "see http:"), f"//www.{parts[0]}.com/{'/'.join(parts)}"),
        ][rng.integers(11)]

    def harmless() -> tuple[str, str]:
        if rng.random() < 0.5:
            return no_credential()
        digest = draw(hexadecimal, int(rng.choice([32, 40, 64])))
        parts = some_words(3)
        return [
            (pick("commit ", "sha256: ", "md5 = ", "checksum ", "etag: ", "digest "), digest),
            (pick("id: ", "uuid ", "ref ", ""), "-".join(draw(hexadecimal, n) for n in (8, 4, 4, 4, 12))),
            (pick("see ", "file ", "path = ", ""), f"{'/'.join(parts)}_{rng.integers(100)}.txt"),
            (pick("https:", "url: http:"), f"//www.{parts[0]}.example.com/{parts[1]}/{rng.integers(10**6)}"),
            (pick("version ", "build ", ""), f"{parts[0]}-{parts[1]}-{rng.integers(10)}.{rng.integers(99)}.{rng.integers(99)}"),
            (pick("call ", "order ", "card ", ""), draw("0123456789", int(rng.integers(12, 20)))),
            (pick("date ", "at ", ""), f"2024-{rng.integers(1, 13):02d}-{rng.integers(1, 29):02d}-{rng.integers(24):02d}.{rng.integers(60):02d}"),
            (pick("", "token ", "key "), "".join(some_words(4)) + str(rng.integers(100))),
            ("", f"{rng.integers(256)}.{rng.integers(256)}.{rng.integers(100, 256)}.{rng.integers(100, 256)}"),
        ][rng.integers(9)]

    rows = []
    for number in range(count):
        lead, value = secret() if number % 2 else harmless()
        loud = rng.random() < 0.1
        before = " ".join(some_words(3)) + " " + lead
        rows.append((before.upper() if loud else before, value.upper() if loud else value, lead[-1] if lead.endswith(('"', "'")) else " ", number % 2))
    return spark.createDataFrame(rows, "before string, value string, after string, is_secret int")


def trained_scanner(docs: DataFrame, text: str = "text") -> Scanner:
    """A scanner with the vocabulary of ``docs``, trained on the example findings."""
    small_batches(docs.sparkSession)
    vocabulary = learn_vocabulary(docs, text)
    return train_scanner(example_findings(docs.sparkSession, vocabulary), vocabulary)
