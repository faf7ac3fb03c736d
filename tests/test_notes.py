"""Learned note scores against the same rules in plain Python, and on held-out notes made up for the tests."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from stratum.functions.text import answer_candidates, query_words
from stratum.operators.text_model import chances, weights_from_seeds, word_weights
from stratum.plans import notes as N
from stratum.plans.trading import stage_trades
from stratum.session import read_table


def _tok(s):
    return re.findall(r"[^\W\d_]+", s.lower())


def test_word_weights_equal_naive_bayes_in_python(spark):
    texts = [("Strong close, strong tape", 3, 1), ("weak close", 0, 5), ("Öl rally", 2, 0), ("123 ...", 1, 1)]
    df = spark.createDataFrame(texts, "text string, one long, two long")
    one, two = Counter(), Counter()
    for text, a, b in texts:
        for w in set(_tok(text)):
            one[w] += a
            two[w] += b
    expected = {w: math.log((one[w] + 1) / 8) - math.log((two[w] + 1) / 9) for w in one | two}
    weights = word_weights(df)
    got = {r.word: r.weight for r in weights.collect()}
    assert got.keys() == expected.keys() and all(abs(got[w] - expected[w]) < 1e-12 for w in got)
    scored = {r.text: r.chance for r in chances(df, weights).collect()}
    assert scored["123 ..."] == 0.5
    assert abs(scored["weak close"] - 1 / (1 + math.exp(-expected["weak"] - expected["close"]))) < 1e-12
    assert word_weights(df.where("false")).count() == 0


def _invented(n, seed):
    """Made-up notes of two kinds; most hold no seed word, only words that go with them."""
    draw = random.Random(seed)
    kinds = (["momentum", "breakout", "ceiling", "chartline", "upswing", "impulse"], ["client", "order", "ticket", "basket", "slices", "blotter"])
    common = ["session", "desk", "today", "volume", "name", "book"]
    out = []
    for i in range(n):
        kind = i % 2
        out.append((" ".join(draw.sample(kinds[kind], 2) + draw.sample(common, 3)), kind))
    return out


def test_seeds_teach_words_that_no_list_has(spark):
    notes = spark.createDataFrame([(t, 1) for t, _ in _invented(600, 1)], "text string, uses long").groupBy("text").agg(F.sum("uses").alias("uses"))
    weights = weights_from_seeds(notes, *N.DRIVER_SEEDS)
    learned = {r.word: r.weight for r in weights.collect()}
    assert min(learned[w] for w in ("ceiling", "chartline", "upswing")) > 1 and max(learned[w] for w in ("ticket", "basket", "slices")) < -1
    held_out = dict(_invented(400, 2))
    got = {r.text: r.chance >= 0.5 for r in chances(spark.createDataFrame([(t,) for t in held_out], "text string"), weights).collect()}
    by_learning = sum(got[t] == (kind == 0) for t, kind in held_out.items()) / len(held_out)
    lead = {t: len(set(t.split()) & set(N.DRIVER_SEEDS[0])) - len(set(t.split()) & set(N.DRIVER_SEEDS[1])) for t in held_out}
    by_list = sum((lead[t] >= 0) == (kind == 0) for t, kind in held_out.items()) / len(held_out)
    assert by_learning > 0.98 > by_list + 0.1


def test_answers_equal_bm25_in_python(spark):
    rarity, mean = {"momentum": 3.0, "price": 0.5}, 3.0
    texts = ["bought at price, on momentum", "price price price; a long clause about momentum and more words", "nothing here", "", ",;"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", answer_candidates("text", rarity, mean).alias("a")).collect()
    for text, found in rows:
        expected = []
        for clause in dict.fromkeys(c.strip() for c in re.split("[;,.!?]", text) if c.strip()):
            words = Counter(_tok(clause))
            room = 1.2 * (0.25 + 0.75 * sum(words.values()) / mean)
            expected.append((-sum(rarity.get(w, 0) * n * 2.2 / (n + room) for w, n in words.items()), clause))
        assert [x.answer for x in found] == [c for _, c in sorted(expected)]
        assert all(abs(x.score + s) < 1e-12 for x, (s, _) in zip(found, sorted(expected)))
    # A rare word outweighs a common one.
    assert rows[0].a[0].answer == "on momentum"


def test_rare_signal_words_lead_over_all_notes(spark):
    notes = [("followed the price trend, earnings",)] + [("price of the day",)] * 50 + [("price, earnings",)]
    texts = N.distinct_notes(spark.createDataFrame(notes, "notes string"))
    best = {r.text: r.answers[0].answer for r in N.signal_answers(texts).collect()}
    assert best["price, earnings"] == "earnings" and "price" in query_words()


def test_entities_keep_every_note(spark, odd_dir):
    trades = stage_trades(read_table(spark, odd_dir, "trade_book"))
    rows = N.trade_note_entities_job(spark, odd_dir).collect()
    assert len(rows) == trades.where("notes is not null").count()
    assert all(-1 <= r.sentiment <= 1 and r.trade_driver in (N.MARKET_SIGNAL, N.EXECUTION_STRATEGY) for r in rows)
    assert len({(r.notes, r.sentiment, r.signal, r.trade_driver) for r in rows}) == len({r.notes for r in rows})
    plan = N.note_sentiment(trades)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_trader_drivers_shares(spark, odd_dir):
    rows = N.trader_drivers_job(spark, odd_dir).collect()
    per = {}
    for r in rows:
        per.setdefault(r.trader_name, 0.0)
        per[r.trader_name] += r.driver_percentage
    assert all(abs(v - 100.0) < 0.02 * 2 for v in per.values())


def test_notes_give_back_the_side_of_misbooked_trades(spark, sf_dir):
    book = read_table(spark, sf_dir, "trade_book").where("trade_type in ('BUY', 'SELL') and trim(notes) != ''")
    # Made-up faults: some trades are booked on the other side, and as many without one.
    fault = F.pmod(F.xxhash64("trade_id", "booked_at"), F.lit(100))
    other = F.when(F.col("trade_type") == "BUY", "SELL").otherwise("BUY")
    faulty = book.withColumn("trade_type", F.when(fault < 3, other).when(fault < 6, None).otherwise(F.col("trade_type")))
    truth = {(r.trade_id, r.booked_at): r.trade_type for r in book.collect()}
    found = N.trade_side_from_notes(faulty).collect()
    assert {(r.trade_id, r.booked_at) for r in found} == truth.keys() and len(found) == len(truth)
    assert all(0.5 <= r.confidence <= 1 for r in found)
    mended = [r.suggested_type == truth[r.trade_id, r.booked_at] for r in found if r.trade_type != truth[r.trade_id, r.booked_at]]
    assert len(mended) > 20 and sum(mended) >= 0.95 * len(mended)
