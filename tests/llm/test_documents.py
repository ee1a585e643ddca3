"""Document operators on small tables made up for the tests, odd rows included."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trendlens.llm import decontaminate, grades, language, line_templates, near_duplicates, pseudonyms, quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, items string, kept boolean"


def table(spark, texts, langs=None):
    rows = [(i, text, langs[i] if langs else "en", "web", "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 9973}" for i in range(n))


def test_contamination_matches_a_plain_search(spark):
    items = {"b": prose(1, 30), "a": prose(1, 12) + " " + prose(2, 9), "short": "Only Four Words Here", "one": "zyzzyva", "none": "", "null": None}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    texts = [
        None, "", "...", prose(1, 30), prose(5, 40) + " " + prose(1, 10).upper() + "! " + prose(6, 7), prose(1, 9), "x " + prose(2, 9), "say ONLY four, words: here. zyzzyva",
        "only four words", " ".join([prose(1, 11)] * 50), prose(9, 3000), "ÉTÉ zyzzyva",
    ]
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontaminate.find_contamination(table(spark, texts), benchmark).collect()}

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for i, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for name, item in items.items():
            item = words(item)
            size = min(10, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    names.add(name)
        assert found[i] == (len(own), len(hit), sorted(names)), text
    clean = decontaminate.drop_contaminated(table(spark, texts), benchmark)
    assert clean.columns == table(spark, texts).columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, f in found.items() if not f[1]}
    assert decontaminate.find_contamination(table(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.find_contamination(table(spark, texts).limit(0), benchmark).count() == 0


def test_quality_counts_and_adaptive_rules(spark):
    junk = " ".join(f"{word}###" for word in prose(3, 80).split())
    texts = [*(prose(i, 80 + i) for i in range(260)), junk, None, "", "few words", "a b c " * 40, "x\nx\n \ny\nx", "a b c d a b c " + prose(500, 60)]
    rows = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        phrases = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(phrases)
        repeated = {k + j for k, p in enumerate(phrases) if often[p] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[i][1:6]) == expected
        assert rows[i]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert {i for i, row in rows.items() if row["kept"]} == {*range(260), 266}
    assert quality_rules.apply_quality_rules(table(spark, texts).limit(0)).count() == 0


def test_language_codes_correct_a_wrong_bit():
    code = language.codewords(5)
    assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) >= 3


def test_languages(spark):
    english = ["the cat sat on the mat with that hat", "this is what they thought about the weather"]
    german = ["der Hund und die Katze schlafen nicht", "ich weiß nicht was das bedeuten soll"]
    known = table(spark, [*english, *german, None, "unlabelled"], ["en", "en", "de", "de", "en", None])
    model = language.learn_languages(known)
    asked = table(spark, ["that is the weather", "die Katze und das Wetter", "123 ...", "", None, "the " * 100_000])
    found = [(r["lang_pred"], 0 <= r["score"] <= 1) for r in language.identify_languages(asked, model).orderBy("doc_id").collect()]
    assert found == [("en", True), ("de", True), ("und", True), ("und", True), ("und", True), ("en", True)]
    nothing = language.learn_languages(known.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(asked, nothing).collect()} == {"und"}


def test_unlabelled_documents_stay(spark):
    docs = table(spark, ["some words", "123 ...", None, "слова"], [None] * 4)
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 3}


def test_grades(spark):
    # made-up ratings: insults are worst, shouting is poor, the rest is good
    def text(i):
        return " ".join("abcdefghij"[(i * k + k // 3) % 10] * 3 for k in range(30))

    texts = [text(i).upper().replace(" ", "!! ") if i % 3 == 1 else text(i) + " idiot" * (i % 3 == 0) for i in range(150)]
    rated = table(spark, texts).selectExpr("doc_id", "text", "CASE doc_id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS grade")
    model = grades.fit_grades(rated)
    assert len(model["grade"].thresholds) == 2 and (model["grade"].thresholds[1:] >= model["grade"].thresholds[:-1]).all()
    asked = table(spark, [f"{text(903)} idiot", text(902), None, ""])
    found = {r["doc_id"]: r for r in grades.grade_documents(asked, model).collect()}
    assert found[1]["kept"] and not found[0]["kept"] and found[0]["expected_grade"] < found[1]["expected_grade"]
    assert grades.grade_documents(asked, grades.fit_grades(rated.limit(0))).count() == 4
    assert grades.sample_ratings(rated, max_rows=10).count() == 10


def test_two_kinds_of_ratings_on_held_out_documents(spark):
    # made-up ratings: some texts insult, some shout, some do both; most words of these long texts say nothing
    def text(i):
        words = prose(i, 200).split()
        return " ".join(word.upper() + "!!" if i % 3 == 0 and k % 4 == 0 else word for k, word in enumerate(words)) + " idiot" * (i % 5 == 0)

    docs = table(spark, [text(i) for i in range(1000)])
    rated = docs.where("doc_id < 800").selectExpr("doc_id", "text", "CASE WHEN doc_id % 7 > 0 THEN int(doc_id % 3 > 0) END AS quality", "int(doc_id % 5 > 0) AS decency")
    found = grades.grade_documents(docs.where("doc_id >= 800"), grades.fit_grades(rated, grade_cols=("quality", "decency"))).collect()
    assert len(found) == 200
    assert sum(r["kept"] == (r["doc_id"] % 3 > 0 and r["doc_id"] % 5 > 0) for r in found) >= 194


def test_line_templates(spark):
    story = [prose(i, 20).translate(str.maketrans("0123456789", "abcdefghij")) for i in range(6)]
    signature = "This post was written by {} on a very quiet day in our little shop by the sea"
    texts = [f"{story[i]}\nPage {i} of 12 in total\n{signature.format(['Ann', 'Bob', 'Cy', 'Di'][i])}\nOk." for i in range(4)]
    docs = table(spark, [*texts, story[4] + "\nPage two of the other book", None, "", "Page 9 of 12 in total"])
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_repeated_lines(docs).collect()}
    assert found == {0: texts[0], **{i: f"{story[i]}\nOk." for i in (1, 2, 3)}, 4: story[4] + "\nPage two of the other book", 5: None, 6: "", 7: ""}
    assert line_templates.drop_repeated_lines(docs).columns == docs.columns
    assert line_templates.drop_repeated_lines(docs.limit(0)).count() == 0


def test_different_sentences_stay(spark):
    report = "The committee will publish its full report on the causes of the accident on {}"
    endings = ["the bridge", "the coast", "Monday", "a quiet street by the river near the old mill"]
    texts = [report.format(ending) for ending in endings] + [report.format("the coast").replace("full", "first")]
    assert [r["text"] for r in line_templates.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()] == texts


def test_every_dropped_line_has_its_like_in_the_result(spark):
    random = Random(4)
    forms = [
        "Posted by {name} on {name} in our little shop at the corner", "Page {n} of {n} in total", "{n} people liked what {name} wrote here yesterday, they say", "All rights reserved by {name}.",
        "a long line that has neither any names nor numbers in it", "Seen {n} times", "{n} {n} {n} apples", "{name} {name} and {name} met the others of the group in town", "short",
    ]

    def line():
        return random.choice(forms).replace("{n}", "{}").replace("{name}", "<>").replace("{}", str(random.randrange(4))).replace("<>", random.choice(["Ann", "Bob", "Cy"]))

    texts = ["\n".join(line() for _ in range(random.randrange(6))) for _ in range(60)]
    found = [r["text"] for r in line_templates.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()]

    def numbers(line):
        return re.sub(r"\d+", "0", line)

    def names(line):
        return re.sub(r"(?<=\w )(Ann|Bob|Cy)", "0", numbers(line))

    def holders(texts, form):
        return Counter(key for text in texts for key in {form(line) for line in text.split("\n")})

    before = {form: holders(texts, form) for form in (str, numbers, names)}
    after = {form: holders(found, form) for form in (str, numbers, names)}
    dropped = 0
    for text, rest in zip(texts, found, strict=True):
        for line in Counter(text.split("\n")) - Counter(rest.split("\n")):
            if line:
                dropped += 1
                assert any(after[form][form(line)] and before[form][form(line)] >= least for form, least in ((str, 2), (numbers, 3), (names, 4))), line
    assert dropped > 50


def test_long_lines_of_two_documents(spark):
    shared = "a passage of more than thirty letters that only two documents have in common, word for word"
    found = line_templates.drop_repeated_lines(table(spark, [f"one\n{shared}", f"two\n{shared}"])).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {0: f"one\n{shared}", 1: "two"}


def test_short_lines(spark):
    chinese = "版权所有未经许可不得转载本网站的任何内容请联系我们获得授权谢谢您的合作与支持"
    names = ["Ann", "Bob", "Cy", "Di", "Ed"]
    own = [f"own{'abcde'[i]}" for i in range(5)]
    texts = [f"{own[i]}\nAll rights reserved.\nPage {i} of 12\nPosted by {names[i]} on Monday in our shop\n{i} 2 3 4\nYes" for i in range(5)]
    texts += [f"one\n{chinese}", f"two\n{chinese}"]
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_repeated_lines(table(spark, texts)).collect()}
    assert found == {0: texts[0], **{i: f"{own[i]}\n{i} 2 3 4\nYes" for i in range(1, 5)}, 5: texts[5], 6: "two"}


def _luhn(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_formats_and_links(spark):
    # all values are made up for the test
    values = ["4737097684299439", "+1 (743) 555-3824", "70.23.22.57", "1984-02-29", "ann.lee@mail.example.com", 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"']
    kept = ["4737097684299438", "300.1.1.1", "1984-02-30", "1.2.3", "Version 2.0."]
    docs = table(spark, [*values, *kept, None, "", f"x {' and '.join(values)}.", " ".join(values[:1] * 2000)])
    found = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymize_documents(docs, "key").collect()}
    hidden = [found[i] for i in range(6)]
    assert not set(hidden) & set(values)
    for pattern, text in zip([r"\d{16}", r"\+1 \(\d{3}\) \d{3}-\d{4}", r"(\d{1,3}\.){3}\d{1,3}", r"(19|20)\d\d-\d\d-\d\d", r"\w{3}\.\w{3}@mail.example.com", r'token = "\w{40}"'], hidden, strict=True):
        assert re.fullmatch(pattern, text)
    assert _luhn(hidden[0])
    assert [found[6 + i] for i in range(5)] == kept
    assert found[11] is None and found[12] == ""
    assert found[13] == f"x {' and '.join(hidden)}."
    assert found[14] == " ".join(hidden[:1] * 2000)


def test_pseudonyms_of_other_forms(spark):
    # all values are made up for the test
    forms = {
        "555-123-4567": r"\d{3}-\d{3}-\d{4}", "555.123.4567": r"\d{3}\.\d{3}\.\d{4}", "555 123 4567": r"\d{3} \d{3} \d{4}", "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
        "25.12.2024": r"\d\d\.(0\d|1[0-2])\.(19|20)\d\d", "12/25/2024": r"(0\d|1[0-2])/(1[3-9]|[23]\d)/(19|20)\d\d", "2024/12/25": r"(19|20)\d\d/\d\d/\d\d",
        'API_TOKEN = "24be64439e3e49cf46b2"': r'API_TOKEN = "\w{20}"', "password=24be64439e3e49cf46b2": r"password=\w{20}",
    }
    found = [r["text"] for r in pseudonyms.pseudonymize_documents(table(spark, [f"x {value}, y" for value in forms]), "key").orderBy("doc_id").collect()]
    for (value, form), text in zip(forms.items(), found, strict=True):
        assert re.fullmatch(f"x {form}, y", text) and value not in text, (value, text)


def _iban_rest(iban):
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def test_pseudonyms_of_accounts_addresses_and_written_dates(spark):
    # all values are made up for the test
    forms = {
        "123-45-6789": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d", "GB82WEST12345698765432": r"GB\d\dWEST\d{14}",
        "2001:db8::8a2e:370:7334": r"[0-9a-f]{4}(:[0-9a-f]{4}){7}", "2001:0DB8:0:0:0:8a2e:0370:7334": r"[0-9a-f]{4}(:[0-9a-f]{4}){7}",
        "3 May 1984": r"\d\d? [A-Z][a-z]{2} (19|20)\d\d", "December 24, 2020": r"[A-Z][a-z]{2,8} \d\d?, (19|20)\d\d",
    }
    kept = ["666-45-6789", "DE88 3704 0044 0532 0130 00", "std::vector", "12:30:45", "31 February 1984", "May 1984"]
    docs = table(spark, [f"x {value}, y" for value in [*forms, *kept]])
    hidden = pseudonyms.pseudonymize_documents(docs, "a key that no plan shows")
    assert "a key that" not in hidden._jdf.queryExecution().toString()
    found = [r["text"] for r in hidden.orderBy("doc_id").collect()]
    for (value, form), text in zip(forms.items(), found, strict=False):
        assert re.fullmatch(f"x {form}, y", text) and value not in text, (value, text)
    assert [_iban_rest(found[i][2:-3]) for i in (1, 2)] == [1, 1] and found[3] == found[4]
    assert found[len(forms) :] == [f"x {value}, y" for value in kept]


def test_names_of_different_people_stay_different(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [a + b for a in letters for b in letters] + list(letters) + ["x" * 30 + a for a in letters] + ["a.b", "ab.", "_"]
    hidden = pseudonyms.pseudonymize_documents(table(spark, [f"{name}@mail.example.com" for name in names]), "key")
    found = {r["text"] for r in hidden.collect()}
    assert len(found) == len(names) and all(re.fullmatch(r"[\w.]+@mail.example.com", text) for text in found)


def test_feistel_is_a_permutation(spark):
    pairs = spark.range(17 * 43).selectExpr("id % 17 AS a", "id DIV 17 AS b")
    moved = pairs.select(pseudonyms.feistel(pairs["a"], pairs["b"], 17, 43, F.lit("key"), "test").alias("p")).select("p.*").distinct()
    assert moved.where("left BETWEEN 0 AND 16 AND right BETWEEN 0 AND 42").count() == 17 * 43


def test_near_duplicates(spark):
    base = prose(1, 300).split()
    copies = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(20, 280, 20)]
    texts = [prose(2, 300), " ".join(base), *copies, " ".join(base).upper() + "!", " ".join(base[:150]), None, "", "two words", "Two  words.", prose(3, 4)]
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    n = len(copies)
    assert {classes[i] for i in range(1, n + 3)} == {1}
    assert [classes[i] - n for i in range(n + 3, n + 8)] == [3, 4, 4, 6, 6]
    kept = near_duplicates.keep_one_per_class(table(spark, texts).union(table(spark, texts)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(classes.values()))
    assert near_duplicates.near_duplicate_classes(table(spark, texts).limit(0)).count() == 0


def test_different_texts_without_or_under_one_id_stay(spark):
    rows = [(None, prose(1, 60)), (None, prose(2, 60)), (None, prose(3, 60)), (3, prose(3, 60)), (5, prose(4, 60)), (5, prose(5, 60)), (5, prose(5, 60)), (None, prose(1, 60)), (None, None)]
    kept = near_duplicates.keep_one_per_class(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([*rows[:2], *rows[3:6], rows[8]], key=str)


def test_near_duplicates_in_a_mixed_bucket(spark, monkeypatch):
    # ten pairs of similar texts, all in one bucket
    texts = [text for i in range(10) for text in (prose(i, 200), prose(i, 200) + " more")]

    def one_bucket(sketches):
        return sketches.select("content", F.lit(1).alias("bucket"), F.lit(len(texts)).cast("long").alias("n"))

    monkeypatch.setattr(near_duplicates, "_shared_buckets", one_bucket)
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 8)
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table(spark, texts)).collect()}
    assert classes == {i: i - i % 2 for i in range(20)}


@pytest.mark.parametrize("shared", [0.5, 0.8, 0.95])
def test_signatures_agree_as_often_as_texts_are_similar(shared):
    import numpy as np

    random = np.random.default_rng(3)
    common, one, other = (random.integers(0, 2**63, n).astype(np.uint64) for n in (int(1000 * shared), *[int(500 * (1 - shared))] * 2))
    a, b = (near_duplicates.signature(np.concatenate([common, own]), 4000) for own in (one, other))
    assert (a == b).mean() == pytest.approx(shared, abs=0.03)
