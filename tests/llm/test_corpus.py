"""Corpus operators against plain Python versions, on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import contamination, fingerprints, licenses, near_copies, pages, private_data, quality, repeats, tokens, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, cell long, label long"
WORDS = ["ba", "co", "Du", "fé", "go", "hi", "ju", "ka", "lo", "mi", "no", "pu", "ra", "se", "to", "vy"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    make = lambda n: " ".join(rng.choice(WORDS) + rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n))
    base, passage = make(120), make(60)
    found = {i: make(rng.randrange(1, 90)) for i in range(40)}
    found |= {50: base, 51: base, 52: base.replace(" ", "\n", 5) + " end", 53: " ".join(words(base)[2:] + ["x"]), 54: make(20) + " " + passage, 55: passage + "\t" + make(30),
              60: None, 61: "", 62: " \n", 63: "one", 64: "ONE", 65: "É é 漢字 😀 <|endoftext|> it's", 66: "aa " * 3000, 67: make(9000)}
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With columns named like ones that the operators make themselves."""
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), 1, 1) for i, t in texts.items()], SCHEMA)


def test_repeated_passages_go(documents, texts):
    size, first, expected = 50, {}, {}
    for i, w in sorted((i, words(t)) for i, t in texts.items()):
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k : k + size]), i)
    for i, text in texts.items():
        w = words(text)
        covered = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k : k + size])] < i for j in range(size)}
        expected[i] = (len(w), len(covered), " ".join(x for k, x in enumerate(w) if k not in covered))
    assert {r[0]: tuple(r[1:]) for r in repeats.remove_repeats(documents, size).collect()} == expected
    assert expected[51][1] == 120 and expected[55][1] == 60


@pytest.mark.parametrize("size", [2, 5])
def test_near_copies_form_groups(documents, texts, size):
    lower = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(t)]
    runs = lambda w: {tuple(w[k : k + size]) for k in range(max(len(w) - size + 1, min(1, len(w))))}
    sets = {i: runs(lower(t)) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: r for r in near_copies.near_copies(documents, size).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}


def test_items_that_collide_hide_no_link():
    """Equal documents of five items, three of which have the same 32 bits."""
    block = [{"first": i, "label": i, "items": [1, 1, 1, 2, 3]} for i in (1, 2)]
    kind = pa.list_(pa.struct([("first", pa.int64()), ("label", pa.int64()), ("items", pa.list_(pa.int32()))]))
    found = near_copies._links(80)(iter([pa.RecordBatch.from_arrays([pa.array([block], kind)], ["block"])]))
    assert [batch.to_pydict() for batch in found] == [{"a": [1], "b": [2]}]


def test_token_ids_equal_the_library_and_decode(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in tokens.decode(tokens.encode(documents, path, lexicon_words=40), path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert b"".join(i.to_bytes(4, "little") for i in ids) == bytes(row.ids)
        assert row.text == (texts[row.doc_id] or "")


def test_encoding_and_decoding_share_a_worker(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    both = tokens.encode_and_decode(documents, path, lexicon_words=40)
    assert sorted(both.collect()) == sorted(tokens.decode(tokens.encode(documents, path, lexicon_words=40), path).collect())
    checked = corpus_pipeline.encode(spark, documents, "")
    assert checked._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_benchmark_passages_are_found(spark, documents, texts):
    items = spark.createDataFrame([(1, " ".join(words(texts[50])[30:45])), (2, "one"), (3, None), (4, ""), (None, "one")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in contamination.benchmark_hits(documents, items).collect()}
    assert len(got) == len(texts)
    assert {i for i, (hits, _) in got.items() if hits} == {50, 51, 52, 53, 63, 64}
    assert got[50] == (15, ["1"]) and got[64] == (1, ["2"])


def test_fingerprints_estimate_overlap(documents, texts):
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(documents, parts=4).collect()}
    assert len(got) == len(texts) and got[50].fingerprint == got[51].fingerprint
    assert got[51].near_next == 1 and got[53].near_next > 0.8 and got[20].near_next < 0.1
    assert got[61].fingerprint == "" and got[61].near_next == 1  # followed by the null text of 60


def test_licenses_overlap(spark):
    rows = spark.createDataFrame([(1, "x GNU General\nPublic License, version 3"), (2, None), (3, "mit licenses"), (4, "CC-BY cc by")], "doc_id long, text string")
    got = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.find_licenses(rows).collect()}
    assert got == {1: (1, 1, 1, "gpl", "gpl,gpl-3.0"), 2: (0, None, None, "", ""), 3: (0, None, None, "", ""), 4: (2, 0, 2, "cc-by", "cc-by")}


def test_toxic_and_poor_documents_are_told_apart(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        toxic, good = i % 5 == 0, i % 3 > 0
        text = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(60)] + ["grumblehead", "sneakworm"] * toxic
        rows.append((i, " ".join(text) if good else " ".join(w + "%%%" for w in text), "en", "s", 0, 0, int(toxic)))
    table = spark.createDataFrame(rows, SCHEMA)
    train = table.where("doc_id < 400")
    scores = toxicity.score_toxicity(table, toxicity.fit(table, train.select("doc_id", F.col("label").alias("toxic"))))
    assert all((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in scores.where("doc_id >= 400").collect())
    model = quality.fit(table, train.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality")))
    good = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in quality.score_quality(table, model).where("doc_id >= 400").collect()]
    assert sum(good) > 0.97 * len(good)


def test_rare_insults_are_flagged(spark):
    """Few toxic examples, and each insult in two of them only. The insults are made up."""
    rng = random.Random(3)
    insults = ["grumblehead", "sneakworm", "dullwit"]
    plain = lambda: " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(30))
    rows = [(i, plain() + (" " + insults[i % 3] + " you " + insults[i % 3] if i < 6 else ""), int(i < 6)) for i in range(60)]
    rows += [(100 + i, f"{plain()} {insult}", None) for i, insult in enumerate(insults)] + [(200 + i, plain(), None) for i in range(20)] + [(300, "ßß", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(table, toxicity.fit(table, table.select("doc_id", "toxic"))).where("doc_id >= 100").collect()}
    assert {i for i, r in got.items() if r.score >= 0.3} == {100, 101, 102}
    assert all(got[i].evidence for i in range(200, 220)) and got[300].evidence == []


def test_main_text_of_pages(spark):
    page = "<body><nav><a href=/>Home</a></nav><article><h1>On &amp; off</h1><p>The  lamp\nflickers at night, and nobody knows why it does so.<p>Then it stops.</article><footer>Imprint</footer>"
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in pages.extract_main_text(rows).collect()} == {
        1: "On & off\n\nThe lamp flickers at night, and nobody knows why it does so.\n\nThen it stops.", 2: "", 3: ""}


def test_private_data_gets_surrogates(spark):
    # Invented people and numbers.
    rows = [(1, "Write to ann.lee@mail.example.com or +1 (988) 555-2485. Mrs. Anna Lee"), (2, "Mrs. Anna Lee, 4041894974608795"), (3, None), (4, "plain text of 2024"), (5, "")]
    got = {r.doc_id: r.text for r in private_data.replace_private_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert (got[3], got[4], got[5]) == (None, "plain text of 2024", "")
    assert not re.search("ann.lee|988|Anna|4041894974608795", got[1] + got[2])
    assert re.fullmatch(r"Write to [a-z]{3}\.[a-z]{3}@[a-z]{4}\.[a-z]{7}\.com or \+\d \(\d{3}\) \d{3}-\d{4}\. (Mrs\. \w+ \w+)", got[1])[1] == got[2].split(",")[0]


def test_names_keep_their_surrogate_without_the_title(spark):
    # Invented people.
    rows = [(1, "Mr John Smith came. John Smith left, Smith's hat too. Smithsonian."), (2, "Ask Mr Smith or Mrs Anna-Maria Smith."), (3, "Господин Иван Петров. Петров ушёл."), (4, "John Smith")]
    got = {r.doc_id: (r.text, r.n_replaced) for r in private_data.replace_private_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    first, last = re.fullmatch(r"Mr (\w+) (\w+) came\. \1 \2 left, \2's hat too\. Smithsonian\.", got[1][0]).groups()
    assert first != "John" and last != "Smith" and got[1][1] == 3
    assert re.fullmatch(rf"Ask Mr {last} or Mrs \w+-\w+ {last}\.", got[2][0]) and "Anna" not in got[2][0] and got[2][1] == 2
    assert re.fullmatch(r"Господин \w+ (\w+ев)\. \1 ушёл\.", got[3][0]) and "Петров" not in got[3][0]
    assert got[4] == ("John Smith", 0)  # nothing in this text tells that it is a name


def test_surrogates_grow_when_all_of_a_form_are_taken(spark):
    """Every address of this form is somebody's, and so is the only secret of its form. All are made up."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    mails = [f"{a}@{b}.com" for a in letters for b in letters]
    rows = [(i, m) for i, m in enumerate(mails)] + [(1000, "password: --------")]
    got = {r.doc_id: r.text for r in private_data.replace_private_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert len(set(got.values())) == len(rows) and not set(got.values()) & {text for _, text in rows}
    assert all(re.fullmatch(r"[a-z]+@[a-z]\.com", got[i]) for i in range(len(mails)))


def test_empty_tables(spark, documents):
    none = documents.where("false")
    assert repeats.remove_repeats(none).count() == near_copies.near_copies(none).count() == fingerprints.compare_with_edits(none).count() == 0
    assert contamination.benchmark_hits(documents, none.select(F.col("doc_id").alias("item_id"), "text")).where("n_hit > 0").count() == 0
    assert private_data.replace_private_data(none, "key").count() == licenses.find_licenses(none).count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert tokens.encode(none, path).count() == 0
    labels = none.select("doc_id", F.col("label").alias("toxic"), F.col("label").alias("quality"))
    assert toxicity.score_toxicity(documents, toxicity.fit(documents, labels)).count() == documents.count()
    assert quality.score_quality(documents, quality.fit(documents, labels)).count() == documents.count()
