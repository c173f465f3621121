import numpy as np
from samples import ODD, documents, prose

from bankflow.llm import hard_negatives, spelling, toxicity

INSULTS = ["dumbovich", "grottelig", "zwerkoid", "blattmuf"]  # made up for the test


def insulted(seed, words=60):
    text = prose(seed, words).split()
    text[seed % words] = INSULTS[seed % 4].upper() + "!"
    return " ".join(text)


def test_toxic_texts_held_out(spark):
    texts = [insulted(k) if k % 5 == 0 else prose(k) for k in range(600)]
    texts += [prose("copied")] * 40  # copies must not make their words look typical
    toxic = [int(k % 5 == 0) for k in range(600)] + [1] * 40
    labels = spark.createDataFrame([*enumerate(toxic), (5, None), (None, 1), (6, 7)], "doc_id long, toxic int")
    model = toxicity.train(documents(spark, texts), labels)
    new = [insulted(k, 300) for k in range(1000, 1020)] + [prose(k, 300) for k in range(2000, 2040)] + ODD
    got = {r.doc_id: r for r in toxicity.score(documents(spark, new), model).collect()}
    assert len(got) == len(new) and all(0 <= r.score <= 1 for r in got.values())
    assert [k for k, r in got.items() if r.predicted] == list(range(20))
    assert got[60].windows == 0 and got[0].toxic_windows == 1


def test_toxicity_without_labels_or_documents(spark):
    docs, none = documents(spark, ODD), spark.createDataFrame([], "doc_id long, toxic int")
    for labels in (none, spark.createDataFrame([(3, 0), (4, 0)], "doc_id long, toxic int")):
        model = toxicity.train(docs, labels)
        scores = {round(r.score, 9) for r in toxicity.score(docs, model).collect()}
        assert scores == {0.5 if labels is none else round(1 / 6, 9)}
    assert toxicity.score(docs.limit(0), model).count() == 0


def variants(n, ratio=5):
    """By comparing all words."""
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    found = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v), default=None) for w, vs in found.items()}
    form = {w: v if v and n[v] >= ratio * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(found[w]), n[form[w]] if form[w] else None) for w in n}


def test_spelling_variants_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    n = {}
    for k in range(60):
        word = "".join(rng.choice(list("abcéïz"), rng.integers(1, 12)))
        for step in range(5):  # chains of edits, ever rarer
            n.setdefault(word, max(1, 5 ** (5 - step) + int(rng.integers(-3, 2))))
            at = int(rng.integers(0, len(word) + 1))
            word = word[:at] + str(rng.choice(list("abé") + [""])) + word[at + int(rng.integers(0, 2)):] or "a"
    n |= {"aaaa": 7, "aaaaa": 7, "x" * 3000: 40, "x" * 3001: 5}
    words = spark.createDataFrame([(w, c, 1) for w, c in n.items()], "word string, n long, form int")
    for symbols in (2, 12):
        got = [tuple(r) for r in spelling.spelling_variants(words, symbols=symbols).collect()]
        assert len(got) == len(n) and set(got) == variants(n)
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_words_of_documents(spark):
    docs = documents(spark, [None, "", "Été ÉTÉ été's", "one ONE two2two", "×x÷ один", "x" * 50_000])
    got = sorted((r.word, r.n) for r in spelling.vocabulary(spelling.running_words(docs), 1, 1).collect())
    assert got == sorted([("Été", 1), ("ÉtÉ", 1), ("été", 1), ("s", 1), ("one", 2), ("two", 2), ("×x÷", 1), ("x" * 50_000, 1)])


def mined(rows, anchors, positives=5, negatives=10):
    out = set()
    for a, label, x in set(anchors):
        score = lambda r: sum(p * q for p, q in zip(x, r[2]))
        ranked = sorted(rows, key=lambda r: (-score(r), r[0]))
        for p in [r for r in ranked if r[1] == label and r[0] != a][:positives]:
            reach = [r for r in ranked if r[1] != label and 30 * score(p) <= 100 * score(r) <= 90 * score(p)]
            out |= {(a, p[0], k + 1, r[0], score(p), score(r)) for k, r in enumerate(reach[:negatives])}
    return out


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    for size in (3, 300, 2**20):  # several rows in a number, two, and one
        rows = [(k, int(rng.integers(0, 3)), tuple(rng.integers(-size, size, 6).tolist())) for k in range(150)]
        rows += [(150 + k, k % 3, rows[7][2]) for k in range(40)] + [(190, 1, (5, 4)), (191, 2, ()), (192, 9, rows[7][2])]
        table = spark.createDataFrame([(*r, "y") for r in rows], "vec_id long, label long, x array<long>, score string")
        want = mined(rows, [r for r in rows if r[0] % 10 == 0])
        for block in (16, 4096):
            got = hard_negatives.hard_negatives(table, table.where("vec_id % 10 = 0"), block_rows=block, block_anchors=7)
            assert sorted(map(tuple, got.collect())) == sorted(want) and want
    assert hard_negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_packed_products_are_exact():
    rng = np.random.default_rng(1)
    for bits in (2, 8, 20, 28):
        a, b = (rng.integers(-(1 << bits), 1 << bits, (n, 9)) for n in (5, 13))
        assert (hard_negatives.packed_products(a, b) == a @ b.T).all()
        assert (hard_negatives.packed_products(a, a) == a @ a.T).all()


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, 0, [0.5, -0.001]), (2, None, [1.0]), (3, 1, None), (4, 1, [1.0, None]), (5, 1, [float("nan")]), (6, 1, [float("inf")]), (None, 1, [1.0])]
    got = hard_negatives.usable_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()
    assert [tuple(r) for r in got] == [(1, 0, [128, -1])]
