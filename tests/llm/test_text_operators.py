"""Operators that work on one text at a time; all texts, tokens and credentials are made up."""

import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from playpulse.llm import byte_pairs, fingerprints, language, secret_scan, token_counts
from playpulse.llm.jobs import RANK_FILE, tokenizer_file

ODD = [None, "", " \n\t ", "a", "é ü ß 汉字 😀", "x" * 50_000, " " * 70_000 + "end", "word " * 30_000, "it's 12 'll\r\n\r\n  go"]


def test_token_ids_equal_the_library_and_decode_to_the_same_bytes(spark, documents):
    ranks = byte_pairs.share_ranks(spark, tokenizer_file(RANK_FILE))
    encoded = documents(ODD).withColumn("ids", byte_pairs.encode(F.col("text"), ranks))
    rows = encoded.withColumn("raw", byte_pairs.decode(F.col("ids"), ranks)).collect()
    library = byte_pairs.Codec(ranks.value).split
    assert isinstance(library, tiktoken.Encoding)
    for row in rows:
        assert bytes(row.raw) == (row.text or "").encode()
        assert row.ids == library.encode_ordinary(row.text or "")


def test_cuts_do_not_change_token_ids(spark):
    codec = byte_pairs.Codec(byte_pairs.share_ranks(spark, tokenizer_file(RANK_FILE)).value)
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choice(["ab", " ", "  ", "\n", "'s", "7", "!", "\x1c", " ", "é"]) for _ in range(60))
        assert byte_pairs.encode_text(codec, text, 5).tolist() == codec.split.encode_ordinary(text)


def greedy(word, first, later):
    count, at, pieces = 0, 0, first
    while at < len(word):
        size = next((n for n in range(len(word) - at, 0, -1) if word[at : at + n] in pieces), 0)
        if not size:
            return 0
        count, at, pieces = count + 1, at + size, later
    return count


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(1)

    def draw(most):
        return "".join(rng.choice("ab") for _ in range(rng.randint(1, most)))

    for _ in range(200):
        first, later = ({draw(4) for _ in range(rng.randint(1, 6))} for _ in range(2))
        counter = token_counts.PieceCounter(first, later)
        for word in (draw(10) for _ in range(50)):
            assert counter.count(word) == greedy(word, first, later), (first, later, word)


def test_token_counts_of_odd_texts(spark, documents):
    vocabulary = spark.sparkContext.broadcast((("a", "wo"), ("rd", "x")))
    rows = documents([None, " ", "a word", "zzz a", "a" + "x" * 10_000]).select(token_counts.count_tokens(F.col("text"), vocabulary).alias("c")).collect()
    assert [tuple(r.c) for r in rows] == [(0, 0, 0), (0, 0, 0), (2, 3, 0), (2, 2, 1), (1, 10_001, 0)]


def test_fingerprints_estimate_shingle_similarity(spark, documents):
    rng = random.Random(2)
    base = [f"w{rng.randrange(10**6)}" for _ in range(1000)]
    for kept in (0, 300, 700, 1000):
        other = base[:kept] + [f"v{rng.randrange(10**6)}" for _ in range(1000 - kept)]
        frame = spark.createDataFrame([(" ".join(base), " ".join(other))], "a string, b string")
        frame = fingerprints.with_fingerprint(fingerprints.with_fingerprint(frame, "a", "x"), "b", "y")
        exact = max(0, kept - 4) / (2 * 996 - max(0, kept - 4))
        assert frame.select(fingerprints.similarity(F.col("x"), F.col("y"))).first()[0] == pytest.approx(exact, abs=0.12)


def test_fingerprints_of_odd_texts(spark, documents):
    texts = [*ODD, "same short text", "same short text"]
    rows = fingerprints.with_fingerprint(documents(texts), "text", "mark").orderBy("doc_id").collect()
    assert [len(r.mark) for r in rows] == [0, 0, 0] + [16] * (len(texts) - 3)
    assert rows[-1].mark == rows[-2].mark != rows[3].mark
    pairs = spark.createDataFrame([([], []), ([], [1] * 16), (None, [])], "a array<long>, b array<long>")
    assert [r[0] for r in pairs.select(fingerprints.similarity(F.col("a"), F.col("b"))).collect()] == [1.0, 0.0, None]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    sounds = {"aa": ["ka", "ri", "mo", "ta"], "bb": ["sch", "ung", "ein", "über"], "cc": ["the", "ing", "wh", "ou"]}

    def text(lang, words):
        return " ".join("".join(rng.choice(sounds[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))

    rows = [(n, text(lang, 30), lang) for n, lang in enumerate(list(sounds) * 60)] + [(999, None, "aa"), (1000, "12 !", None)]
    known = language.learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    names, scores = known.nearest([text(lang, 15) for lang in sounds for _ in range(20)] + [None, "", "42 +"])
    assert names == [lang for lang in sounds for _ in range(20)] + ["und"] * 3
    assert scores[:60].min() > 0.3 and not scores[60:].any()


def test_languages_without_labels(spark):
    known = language.learn_profiles(spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string"))
    assert known.languages == [] and known.nearest(["text"])[0] == ["und"]


def test_secrets_are_told_from_harmless_values(spark, documents):
    # Every value is made up for the test.
    secrets = ['the token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432" here', "api_key: Zx81kQp0LmN7vB3tYw5RsD2f"]
    plain = [None, "", "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a098765432", "see docs/reading/words_12.txt", "words only and more words " * 2000]
    docs = documents(secrets + plain)
    scanner = secret_scan.trained_scanner(docs)
    rows = docs.select("text", secret_scan.find_secrets(F.col("text"), scanner).alias("f"), secret_scan.redact(F.col("text"), scanner).alias("clean")).collect()
    assert [len(r.f) for r in rows] == [1, 1] + [0] * len(plain)
    assert [r.clean for r in rows] == ['the token = "<secret>" here', "api_key: <secret>", *plain]


def test_passwords_and_keys_of_any_length_and_characters_are_found(spark, documents):
    # Every value is made up for the test.
    secrets = {
        "password: {} and more": "hunter2",
        'db_password = "{}"': "Tr!ck&y#9",
        '{{"password": "{}", "user": "x"}}': "Blue$Horse!7",
        "export PGPASSWORD={}": "Xk9!pq",
        "see https://a.example/?token={}&user=me": "a8Fk2Lq9",
        "api_key: {}": "ZxkQpLmNvBtYwRsDfGhJkQwXz",
        'the token = "{}"': "qjxkzvbwpqhgtrdmfzxw",
        'passphrase: "{}"': "green lamp seven river stone",
    }
    plain = ["password: required", "the key: be patient", "monkey: bananas", 'secret = os.environ["SECRET"]', "password: <your_password>", "=" * 40, "well-known-side-effects"]
    words = "green lamp seven river stone your password required patient bananas well known side effects secret monkey"
    scanner = secret_scan.trained_scanner(documents([words] * 5))
    for text, value in secrets.items():
        whole = text.format(value)
        assert [whole[a:b] for a, b, _ in scanner.find(whole)] == [value]
    assert [scanner.find(text) for text in plain] == [[]] * len(plain)
