"""Fingerprints, pseudonyms, encoding, scores and languages of single texts and small tables."""

import hashlib
import math
import random

import sentencepiece
from pyspark.sql import functions as F

from quayside.llm import fingerprints, language, ngram_model, pieces, pseudonyms

ODD = [(900, None), (901, ""), (902, " \n"), (903, "ß ž"), (903, "ß ž"), (None, "no id"), (905, "word " * 50000)]


def documents(spark, path):
    docs = spark.read.parquet(path).select("doc_id", "text")
    return docs.union(spark.createDataFrame(ODD, docs.schema))


def test_common_extension():
    a, b = fingerprints.PrefixHashes("xxabcdefg"), fingerprints.PrefixHashes("abcdeXfg")
    assert a.common_extension(2, b, 0) == 5
    assert a.common_extension(9, b, 0) == 0
    assert a.spans(7, 9) == b.spans(6, 8)


def test_likeness():
    draw = random.Random(1)
    text = "".join(draw.choice("abcdefgh ") for _ in range(3000))
    print_ = fingerprints.Fingerprint(text)
    assert fingerprints.Fingerprint.parse(str(print_)).likeness(print_) == 1
    for other, true in ((text[:1500] + "#" * 1500, 0.5), ("#" + text, 1.0), (text[::-1], 0.0), ("", 0.0)):
        assert 0.8 * true - 0.01 <= print_.likeness(fingerprints.Fingerprint(other)) <= true


def test_likeness_of_texts_with_scattered_edits():
    draw = random.Random(2)
    for size in (600, 3000, 40000):
        text = "".join(draw.choice("abcdefgh ") for _ in range(size))
        cuts = [size * k // 6 for k in range(7)]
        edited = "#".join(text[s + 1 : e] for s, e in zip(cuts, cuts[1:], strict=False))
        prints = fingerprints.Fingerprint(text), fingerprints.Fingerprint(edited)
        assert 0.6 <= prints[0].likeness(prints[1]) <= 1
        assert fingerprints.Fingerprint.parse(str(prints[0])).likeness(prints[1]) == prints[0].likeness(prints[1])
        moved = fingerprints.Fingerprint(text[size // 2 :] + text[: size // 2])
        assert prints[0].likeness(moved) > 0.85
    assert fingerprints.Fingerprint("ten chars.").likeness(fingerprints.Fingerprint("ten c#####")) == 0.5


def test_error_of_likeness_of_long_texts():
    draw = random.Random(8)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 9))) for _ in range(500)]
    for size in (21_000, 60_000, 200_000):
        text, other = (" ".join(draw.choice(words) for _ in range(size // 4))[:size] for _ in range(2))
        for part in (0.2, 0.5, 0.9):
            edited = text[: int(size * part)] + other[int(size * part) :]
            exact, estimate = (
                fingerprints.Fingerprint(text, kept).likeness(fingerprints.Fingerprint(edited, kept)) for kept in (None, fingerprints.STRETCHES)
            )
            assert part - 0.001 <= exact <= part + 0.1  # both halves are made of the same words
            assert abs(estimate - exact) < 0.08


def test_edited_documents(spark, small_documents):
    docs = documents(spark, small_documents)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text is not None, r.text))
    texts = [r.text or "" for r in rows]
    wanted = []
    for k, (row, text) in enumerate(zip(rows, texts, strict=True)):
        half, after = len(text) // 2, texts[(k + 1) % len(texts)]
        edited = text[: len(text) - half] + after[:half]
        own, other, next_ = map(fingerprints.Fingerprint, (text, edited, after))
        digest = hashlib.sha256(edited.encode()).hexdigest()
        wanted.append((row.doc_id or -1, len(text), digest, str(own), str(other), own.likeness(other), own.likeness(next_)))
    found = fingerprints.edited_likeness(docs.withColumn("part", F.lit(1)).repartition(3)).collect()
    assert sorted((r.doc_id or -1, *r[1:]) for r in found) == sorted(wanted)
    assert fingerprints.edited_likeness(docs.limit(0)).collect() == []


def test_pseudonyms_keep_the_format_and_can_be_undone(spark):
    # All values are made up for the test.
    text = 'a.b1@mail.example.com +1 (668) 555-2281, 4539578763621486 from 10.0.0.255 on 2024-02-29 31.12.1999 token = "00aa11bb22"'
    moved, spans = pseudonyms.pseudonymise(text, b"key")
    assert [kind for kind, *_ in spans] == ["email", "phone", "card", "address", "date", "date", "secret"]
    assert pseudonyms.pseudonymise(moved, b"key", back=True)[0] == text
    assert not any(part in moved for part in ("a.b1@", "555-2281", "4539578763621486", "10.0.0.255", "2024-02-29", "00aa11bb22"))
    clean = "4539578763621487, 300.1.1.1, 2023-02-29, version 2.0.1 and 12345"
    assert pseudonyms.pseudonymise(clean, b"key") == (clean, [])
    docs = spark.createDataFrame([(1, text), (2, f"again {text}"), (3, None), (4, "")], "doc_id long, text string")
    rows = pseudonyms.pseudonymise_documents(docs.withColumn("replaced", F.lit(0)), b"key").collect()
    assert [r.text for r in rows] == [moved, f"again {moved}", None, ""]


def test_pseudonyms_of_other_spellings(spark):
    # All values are made up for the test.
    values = {
        "secret": [
            ('token="', "00aa11bb22"), ("password: ", "hunter22"), ("api_key=", "sk-Ab12Cd34Ef"), ("Bearer ", "eyJhbGciOi.J9x7"),
            ('DB_PASSWORD = "', "x1y2z3w4"), ('"secret": "', "deadbeef"), ("ghp_", "a1B2" * 9),
        ],
        "phone": [("call +44", " 20 7946 0958"), ("+49", "3012345678")],
        "account": [("GB", "82 WEST 1234 5698 7654 32"), ("to DE", "89370400440532013000")],
        "address": [("from ", "2001:db8::ff00:42:8329")],
        "date": [("at ", "2024-02-29")],
    }
    for kind, cases in values.items():
        for mark, value in cases:
            text = f"{mark}{value}{'T10:00' if kind == 'date' else ' AND so on'}"
            moved, spans = pseudonyms.pseudonymise(text, b"key")
            assert [k for k, *_ in spans] == [kind] and value not in moved and len(moved) == len(text)
            assert moved.startswith(mark) and pseudonyms.pseudonymise(moved, b"key") != (moved, [])
            assert pseudonyms.pseudonymise(moved, b"key", back=True)[0] == text
    clean = "GB83 WEST 1234 5698 7654 32, 12:34:56, std::dead::beef, password: please, the secret: nothing, tokens = 12345678"
    assert pseudonyms.pseudonymise(clean, b"key") == (clean, [])
    long = f"{clean}\n" * 20_000 + "password=hunter22"
    assert len(pseudonyms.pseudonymise(long, b"key")[1]) == 1
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pseudonyms.pseudonymise_documents(docs, b"key").collect() == []


def test_runs_of_characters_against_plain_counts(monkeypatch):
    text = "Ein Täxt, 12 mal; 𝔘nd \n" * 40
    whole = language.gram_counts(text)
    shown = "".join(" " if ord(c) < 128 and not c.isalpha() else c for c in f" {text.lower()} ")
    assert whole.sum() == sum(len(shown) - k for k in range(3))
    assert (whole > 0).sum() <= len({shown[k : k + n] for n in (1, 2, 3) for k in range(len(shown) - n + 1)})
    for size in (1, 2, 3, 7, 100):
        monkeypatch.setattr(language, "_BLOCK", size)
        assert (language.gram_counts(text) == whole).all()


def test_permutation_covers_its_domain():
    values = {tuple(pseudonyms.permute([a, b, c], [3, 5, 2], b"k", "x")) for a in range(3) for b in range(5) for c in range(2)}
    assert len(values) == 30


def test_encoding_equals_the_library(spark, small_documents):
    file = pieces.vocabulary_file()
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    draw = random.Random(5)
    texts = ["".join(draw.choice("aeinst hor\nzé日𝔘0") for _ in range(draw.randrange(80))) for _ in range(300)]
    docs = documents(spark, small_documents).union(spark.createDataFrame(list(enumerate(texts, 2000)), "doc_id long, text string"))
    for row in pieces.encode_documents(docs.withColumn("ids", F.lit(1)), file).collect():
        if row.text is None:
            assert row.ids is row.n_ids is row.restored is None
        else:
            assert row.ids == library.encode(row.text)
            assert row.restored and row.n_ids == len(row.ids)
    decoded = pieces.decode_documents(pieces.encode_documents(docs, file), file)
    assert decoded.where("NOT decoded <=> text").count() == 0


def test_model_against_plain_counts(spark):
    texts = ["a b a b c", "A b", "b c", None, "c a b d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    model = ngram_model.train(docs)
    said = [[*(t or "").lower().split(), "<end>"] for t in texts]
    every = [w for s in said for w in s]
    assert (model.tokens, model.words) == (len(every), len(set(every)))
    for row in ngram_model.score_documents(docs, model).collect():
        s = said[row.doc_id]
        base = sum(math.log10((every.count(w) + 0.5) / (len(every) + 0.5 * (len(set(every)) + 1))) for w in s)
        assert (row.n_tokens, row.n_known) == (len(s), len(s)) and math.isclose(row.base_score, base)


def test_held_out_documents_are_likelier_than_by_single_words(spark, small_documents):
    docs = spark.read.parquet(small_documents).select("doc_id", "text")
    model = ngram_model.train(docs.where("doc_id % 5 <> 1"))
    scores = ngram_model.score_documents(docs.where("doc_id % 5 = 1"), model)
    total = scores.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert total.score > total.base
    empty = ngram_model.train(docs.limit(0))
    assert all(math.isfinite(r.score) for r in ngram_model.score_documents(documents(spark, small_documents), empty).collect())


def test_three_words_tell_more_than_two(spark):
    texts = ["a x b", "c x d"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame([(0, "a x b"), (1, "a x d")], "doc_id long, text string")
    two, three = (
        {r.doc_id: r.score for r in ngram_model.score_documents(asked, ngram_model.train(docs, order=order)).collect()}
        for order in (2, 3)
    )
    assert math.isclose(two[0], two[1]) and three[0] > three[1] + 0.5 and three[0] > two[0]


def test_languages_of_held_out_documents(spark, small_documents):
    docs = spark.read.parquet(small_documents).select("doc_id", "text", "lang")
    model = language.fit(docs.where("doc_id % 3 <> 1"))
    found = language.identify(docs.where("doc_id % 3 = 1").withColumn("score", F.lit("x")), model)
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    odd = language.identify(spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "²")], "doc_id long, text string"), model)
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}
    assert language.fit(docs.limit(0)).predict("some text") == ("und", 0.0)


def test_encoding_in_parts_equals_encoding_at_once(monkeypatch):
    file = pieces.vocabulary_file()
    texts = [f"some word{k} and nöthing else{k * k}\n" * 3 for k in range(300)] + ["", "x" * 5000]
    whole = pieces.Vocabulary(file).encode(texts)
    for name, value in {"PART_CHARACTERS": 100, "KNOWN_WORDS": 50, "KNOWN_PAIRS": 20}.items():
        monkeypatch.setattr(pieces, name, value)
    small = pieces.Vocabulary(file)
    for _ in range(2):  # the second time after forgetting
        for got, want in zip(small.encode(texts), whole, strict=True):
            assert (got == want).all()
