import numpy as np
import pyarrow as pa
from tidewright.llm.quality import QualityModel, features, fit, score_quality, train_quality_model
from tidewright.llm.text import Texts

WORDS = [f"w{i}" for i in range(200)]


def made_up(n, seed):
    """Invented documents: good ones are prose-like, bad ones repeat a word or shout symbols."""
    random, rows = np.random.default_rng(seed), []
    for i in range(n):
        words = [WORDS[k] for k in random.integers(0, 200, random.integers(5, 120))]
        good = int(random.random() < 0.7)
        if not good:
            words = [words[0]] * len(words) if random.random() < 0.5 else [w.upper() + "!!%%" for w in words]
        rows.append((i, " ".join(words), good, None if i % 9 == 0 else i))
    return rows


def test_linear_time_sum_equals_all_pairs():
    random = np.random.default_rng(1)
    rows, columns, values = features(Texts(pa.array(["a b b c\nD.", None, "", "x " * 50])), [np.array([1.0, np.nan, 3.0, 9.0])])
    model = QualityModel(0.3, random.normal(size=20_000), random.normal(size=(20_000, 8)), ("m",))
    for i, got in enumerate(model.score(rows, columns, values, 4)):
        own = [(c, float(v)) for r, c, v in zip(rows, columns, values) if r == i]
        total = model.bias + sum(model.weights[c] * v for c, v in own)
        total += sum(model.factors[a] @ model.factors[b] * x * y for k, (a, x) in enumerate(own) for b, y in own[:k])
        assert abs(got - 1 / (1 + np.exp(-np.clip(total, -30, 30)))) < 1e-6


def test_held_out_accuracy_and_odd_rows(spark):
    schema = "doc_id long, text string, quality int, n_chars long"
    train = spark.createDataFrame(made_up(1500, 1), schema)
    model = train_quality_model(train.drop("quality"), train.select("doc_id", "quality"), metadata=("n_chars",))
    test = spark.createDataFrame([*made_up(500, 2), (-1, None, None, None), (-2, "", None, 0), (-3, "long " * 100_000, None, 1)], schema)
    rows = score_quality(test.withColumn("score", test.quality), model, ["doc_id", "quality", "score"]).collect()
    assert len(rows) == 503 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([(r.score >= 0.7) == r.quality for r in rows if r.quality is not None]) > 0.95


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    model = train_quality_model(docs, labels)
    assert abs(score_quality(docs, model, []).first().score - 0.5) < 0.05
    assert score_quality(docs.limit(0), model, ["doc_id"]).count() == 0
    assert fit([], ()).bias == 0.0


def test_capped_training_rows_do_not_depend_on_their_order(spark):
    rows = made_up(600, 4)
    schema = "doc_id long, text string, quality int, n_chars long"
    models = []
    for order in (rows, rows[::-1]):
        train = spark.createDataFrame(order, schema).repartition(len(models) * 4 + 1)
        models.append(train_quality_model(train.drop("quality"), train.select("doc_id", "quality"), max_rows=100))
    assert np.array_equal(models[0].weights, models[1].weights) and np.array_equal(models[0].factors, models[1].factors)
