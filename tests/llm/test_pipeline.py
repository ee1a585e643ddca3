"""All stages of the corpus pipeline on a small corpus made up for the test."""

import random

import corpus_pipeline

SYLLABLES = {"en": ["the", "ing", "wh", "ere", "th", "and", "ly", "ou"], "de": ["sch", "ein", "ung", "der", "zu", "tz", "ich", "ver"], "fr": ["eau", "que", "oi", "les", "ai", "ment", "du", "é"]}
UNKNOWN = ["kpo", "gbw", "zxa", "uru", "mvi", "yyk", "oqo", "jha"]


def prose(syllables, seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(words))


def corpus():
    """Texts with their languages, and the numbers of those that should be left."""
    rows = [(prose(SYLLABLES[lang], seed, 120), lang) for seed in range(20) for lang in SYLLABLES]
    kept = list(range(len(rows)))
    boilerplate = "Read more stories like this one on our page every day"
    for i in (3, 4, 5):
        rows[i] = (rows[i][0] + "\n" + boilerplate, rows[i][1])
    item = prose(SYLLABLES["en"], "item", 15)
    # what follows goes: an unknown language, no letters, a near copy, a benchmark passage, nothing but boilerplate
    rows += [(prose(UNKNOWN, 1, 120), None), ("12 34", "en"), (rows[10][0] + " the", "de"), (prose(SYLLABLES["en"], "other", 80) + " " + item, "en"), (boilerplate, "en")]
    return rows, kept, item


def test_known_survivors(spark, tmp_path):
    rows, kept, item = corpus()
    docs = [(i, text, lang, "web", len(text)) for i, (text, lang) in enumerate(rows)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r["decoded"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == kept
    assert found[3] == rows[3][0] and found[4] == rows[4][0].split("\n")[0]


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
