"""Language and toxicity models: accuracy on held-out texts that the tests make up."""

from __future__ import annotations

import random

from brandpulse.llm.langid import identify_languages, keep_identified, learn_languages
from brandpulse.llm.toxicity import learn_toxicity, score_toxicity

SYLLABLES = {"xa": ["the", "ing", "wh", "er", "sh"], "xb": ["ñe", "ción", "ll", "os", "que"], "xc": ["sch", "ung", "ü", "ein", "pf"]}


def sentence(draw, language, words=40):
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 3))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(1)
    rows = [(i, sentence(draw, language), language, "row") for i, language in enumerate(draw.choices(list(SYLLABLES), k=300))]
    odd = [(900, None, "xa", ""), (901, "", "xa", ""), (902, "12 !?", "xa", ""), (903, "ß" * 50_000, None, "")]
    schema = "doc_id long, text string, lang string, row string"
    model = learn_languages(spark.createDataFrame(rows[:200] + odd, schema))
    docs = spark.createDataFrame(rows[200:] + odd, schema)
    found = {r.doc_id: r for r in identify_languages(docs, model).select("row.doc_id", "row.lang", "lang_pred", "score").collect()}
    assert sum(r.lang == r.lang_pred for i, r in found.items() if i < 900) >= 98
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    kept = keep_identified(docs, model)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == set(found) - {900, 901, 902}
    assert learn_languages(docs.limit(0)) is None
    assert identify_languages(docs, None).where("lang_pred = 'und'").count() == docs.count()


def test_texts_in_untaught_languages_go(spark):
    draw = random.Random(3)
    taught = [(i, sentence(draw, language), language) for i, language in enumerate(draw.choices(list(SYLLABLES), k=400))]
    # Made-up texts: one in another script, one in the same letters, and letter junk.
    others = ["все люди рождаются свободными и равными в своем достоинстве и правах " * 3,
              "wszyscy ludzie maja takie same prawa oraz godnosc bez wzgledu na pochodzenie " * 3,
              "".join(draw.choice("qzxkvjwpfg ") for _ in range(300))]
    schema = "doc_id long, text string, lang string"
    model = learn_languages(spark.createDataFrame(taught[:200], schema))
    docs = spark.createDataFrame(taught[200:] + [(1000 + i, text, None) for i, text in enumerate(others)], schema)
    kept = {r.doc_id for r in keep_identified(docs, model, taught_only=True).collect()}
    assert len(kept) >= 198 and max(kept) < 1000


def test_toxicity_of_held_out_and_stretched_insults(spark):
    draw = random.Random(2)
    insults = ["blockhead", "nitwit", "scoundrel"]  # mild words that stand for insults in this test
    rows, labels = [], []
    for i in range(400):
        words, toxic = sentence(draw, "xa", 25).split(), int(draw.random() < 0.4)
        if toxic:
            words[draw.randrange(25)] = draw.choice(insults)
        rows.append((i, " ".join(words), "text"))
        labels.append((i, toxic))
    rows += [(900, None, ""), (901, "", ""), (902, "you block.head", ""), (903, "a nit-wit!", ""), (904, "the " * 60_000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    table = spark.createDataFrame(labels[:250] + [(1000, 1), (900, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, table)
    found = {r.doc_id: r.score for r in score_toxicity(docs, model).select("row.doc_id", "score").collect()}
    assert len(found) == len(rows) and all(0 <= score <= 1 for score in found.values())
    assert sum((found[i] >= 0.5) == toxic for i, toxic in labels[250:]) >= 147
    assert [found[i] >= 0.5 for i in (900, 901, 902, 903, 904)] == [False, False, True, True, False]
    assert learn_toxicity(docs, table.limit(0)) is None
    assert score_toxicity(docs, None).where("score = 0").count() == len(rows)


def test_insults_with_all_letters_apart(spark):
    draw = random.Random(4)
    insults = ["blockhead", "nitwit", "scoundrel"]  # mild words that stand for insults in this test
    rows = []
    for i in range(300):
        words, toxic = sentence(draw, "xa", 25).split(), i % 2
        if toxic:
            words[draw.randrange(25)] = draw.choice(insults)
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.drop("toxic"), docs.drop("text"))
    apart = [f"the sher {gap.join(word)} ing" for word in insults for gap in (".", " ", "--", " . ", "*_*", "  ")]
    clean = ["a b c d e f g", "the s h e r ing", "x . y . z", "a--b--c--d", "wh-er, the (er) 1 2 3 s", "t h e", "a " * 200, "s.h.i.n.g", "n", "b"]
    assert [text for text, score in zip(apart, model.probabilities(apart), strict=True) if score < 0.5] == []
    assert [text for text, score in zip(clean, model.probabilities(clean), strict=True) if score >= 0.5] == []
