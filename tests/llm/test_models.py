"""Fitted operators: held-out accuracy, recall against brute force, and odd rows; all texts are made up here."""

import numpy as np

from stratum.llm import neighbours, quality, toxicity

RNG = np.random.default_rng(11)
SYLLABLES = ["ta", "ro", "mi", "sen", "lo", "ka", "ver", "du"]


def prose(count):
    return ["".join(RNG.choice(SYLLABLES, RNG.integers(1, 4))) for _ in range(count)]


def test_neighbours_recall_and_ties(spark):
    points = RNG.standard_normal((3000, 16))
    points[100:400] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(9001, None), (9002, [0.0] * 16), (9020, [float("nan")] * 16), (9040, [None] * 16), (9060, [1.0]), rows[5]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(spark, vectors, vectors.where("vec_id % 20 = 0"), leaf=100, sample=1500, part=700).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for query, own in found.items():
        scores = (points * points[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        got = [own[i] for i in range(1, 21)]
        assert got == sorted(got, key=lambda x: (-x[1], x[0])) and all(scores[i] == s for i, s in got)
        hits += len({i for i, _ in got} & set(best.tolist()))
    assert hits >= 0.9 * 20 * len(found)
    few = vectors.where("vec_id < 3")
    assert neighbours.nearest_neighbours(spark, few, few).count() == 6
    assert neighbours.nearest_neighbours(spark, few.limit(0), few.limit(0)).count() == 0


def test_quality_grades_held_out_texts(spark):
    def text(grade):
        w = prose(RNG.integers(20, 200))
        return " ".join(w) if grade == 2 else " | ".join(w) if grade == 1 else "!! ".join(w).upper()
    grades = RNG.integers(0, 3, 600)
    rows = [(i, text(g)) for i, g in enumerate(grades)] + [(1000, None), (1001, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    ratings = spark.createDataFrame([(i, int(g)) for i, g in enumerate(grades[:400])] + [(5, None), (None, 1)], "doc_id long, grade int")
    found = {r.doc_id: r for r in quality.grade_documents(documents, ratings).collect()}
    assert len(found) == len(rows)
    assert np.mean([found[i].accepted == (grades[i] > 0) for i in range(400, 600)]) > 0.97
    means = [np.mean([found[i].expected_grade for i in range(400, 600) if grades[i] == g]) for g in range(3)]
    assert means == sorted(means)
    assert quality.grade_documents(documents, ratings.limit(0)).where("accepted").count() == len(rows)
    assert quality.grade_documents(documents.limit(0), ratings).count() == 0


def test_toxic_words_are_found(spark):
    def text(toxic):
        w = prose(RNG.integers(20, 300))
        for _ in range(3 * toxic):  # an invented insult with changing endings
            w[RNG.integers(len(w))] = "grumpf" + "".join(RNG.choice(SYLLABLES, 1))
        return " ".join(w)
    labels = RNG.integers(0, 2, 600)
    texts = [text(t) for t in labels]
    model = toxicity.fit_toxicity(texts[:400], labels[:400])
    documents = spark.createDataFrame([*enumerate(texts[400:]), (1000, None), (1001, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.find_toxicity(documents, model).collect()}
    assert np.mean([(found[i].score >= 0.5) == t for i, t in enumerate(labels[400:])]) > 0.97
    assert found[1000].score == found[1001].score < 0.5 and found[1000].spans == []
    for i, t in enumerate(texts[400:]):
        assert all(t[s.start:s.start + s.length].startswith("grumpf") for s in found[i].spans)
    assert toxicity.fit_toxicity([], np.zeros(0, int)).calibration[0] < 0


def test_marginals_equal_enumeration():
    scores, steps = RNG.standard_normal(9), np.array([[1.0, 0.3], [0.7, 2.5]])
    first = np.array([1, 0, 0, 0, 0, 1, 0, 0, 0], bool)
    expected, moves = np.zeros(9), np.zeros((2, 2))
    for begin, end in ((0, 5), (5, 9)):
        total, together = 0.0, np.zeros((2, 2))
        for states in np.ndindex(*[2] * (end - begin)):
            weight = np.exp(np.dot(states, scores[begin:end])) * np.prod([steps[a, b] for a, b in zip(states, states[1:])])
            total += weight
            expected[begin:end] += weight * np.array(states)
            for a, b in zip(states, states[1:]):
                together[a, b] += weight
        expected[begin:end] /= total
        moves += together / total
    assert np.allclose(toxicity.marginals(scores, first, steps), expected)
    chances, steps_taken = toxicity.expectations(scores, first, steps)
    assert np.allclose(chances, expected) and np.allclose(steps_taken, moves)


def test_marginals_of_a_long_text_equal_plain_passes():
    count, steps = 3000, np.array([[1.0, 0.2], [0.3, 6.0]])
    scores, first = RNG.standard_normal(count) - 1, np.arange(count) == 0
    own = np.c_[np.ones(count), np.exp(scores)]
    ahead, behind = own.copy(), np.ones((count, 2))
    for i in range(1, count):
        ahead[i] *= ahead[i - 1] @ steps
        ahead[i] /= ahead[i].sum()
    for i in range(count - 2, -1, -1):
        behind[i] = steps @ (own[i + 1] * behind[i + 1])
        behind[i] /= behind[i].sum()
    both = ahead * behind
    assert np.allclose(toxicity.marginals(scores, first, steps), both[:, 1] / both.sum(axis=1), atol=1e-4)


def test_tied_neighbours_have_the_smallest_ids(spark):
    draw = np.random.default_rng(8)
    bits = draw.integers(0, 2, (1500, 12)).astype(float)
    bits[:, 0] = 1
    names = draw.permutation(1500)
    vectors = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(names, bits)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(spark, vectors, vectors.where("vec_id % 20 = 0"), leaf=4000).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    scores = bits @ bits.T
    for row in np.flatnonzero(names % 20 == 0):
        order = [i for i in np.lexsort((names, -scores[row])) if i != row][:20]
        assert found[names[row]] == {k: (names[i], scores[row, i]) for k, i in enumerate(order, 1)}
