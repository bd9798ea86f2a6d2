import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from orderlake.llm.gru import ForwardPass, initial_parameters
from orderlake.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    train_network,
    with_toxicity,
)
from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    long_text,
    generate_text,
    make_df,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up words used as placeholders for real insults.
INSULTS = ["grumpkin", "snarklish", "snarkly", "snarkler", "snarklet"]


def make_toxic_text(seed: int, insult: str, num_words: int = 60) -> str:
    words = generate_text(seed, num_words).split()
    words.insert(random.Random(seed).randint(0, num_words), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(n, INSULTS[n % 5]) if n % 4 == 0 else generate_text(n, 60)
        for n in range(600)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (601, 0),
    ]
    return fit_toxicity(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS),
        make_df(spark, labels, LABELS_SCHEMA),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: parameter.shape
        for name, parameter in initial_parameters(3, 2, rng).items()
    }
    parameters = {name: rng.normal(0, 0.7, shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 4, 3))
    weights = rng.normal(size=4)
    sequence_mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    gradients, d_inputs = ForwardPass(parameters, inputs, sequence_mask).gradients(
        weights
    )

    for array, gradient in [
        (inputs, d_inputs),
        *((parameters[name], gradients[name]) for name in shapes),
    ]:
        for index in np.ndindex(array.shape):
            losses = []
            for delta in (1e-6, -1e-6):
                array[index] += delta
                losses.append(
                    ForwardPass(parameters, inputs, sequence_mask).log_odds @ weights
                )
                array[index] -= delta
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_classifies_held_out_texts_correctly(spark, model):
    toxic_texts = [
        make_toxic_text(1000 + n, INSULTS[n % 5].upper() + "!", 3 * n)
        for n in range(100)
    ]
    clean_texts = [generate_text(2000 + n, 3 * n) for n in range(100)]
    docs = make_documents_df(spark, [*toxic_texts, *clean_texts, *EDGE_CASE_TEXTS])
    assert values(drop_toxic(docs, model, 0.3), "doc_id") == list(
        range(100, docs.count())
    )


def test_detects_single_insult_regardless_of_position_and_text_length(spark, model):
    words = generate_text(5000, 100).split()
    texts = [" ".join([*words[:pos], "grumpkin", *words[pos:]]) for pos in range(101)]
    docs = make_documents_df(spark, [long_text(), f"{long_text()} grumpkin", *texts])
    scores = collect_by_doc_id(with_toxicity(docs, model), "toxicity")
    assert scores.pop(0) < 0.3 < min(scores.values()) <= 1


def test_character_features_detect_unseen_spellings(model):
    texts = pa.array(
        [make_toxic_text(1, "snarklface"), make_toxic_text(2, "grumpkins")]
    )
    assert (model.scores(texts) > 0.3).all()


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(0, 0), (7, 1)], 0), ([(0, 1)], 1)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = make_documents_df(spark, ["a", None])
    model = fit_toxicity(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert values(with_toxicity(docs, model), "toxicity") == [score, score]


@pytest.mark.parametrize(
    "texts", [[None, ""], ["same words", "same words"], ["a b", None]]
)
def test_degenerate_training_data_gives_valid_scores(spark, texts):
    docs = make_documents_df(spark, texts)
    model = fit_toxicity(docs, make_df(spark, [(0, 0), (1, 1)], LABELS_SCHEMA), steps=5)
    assert all(
        0 <= score <= 1 for score in values(with_toxicity(docs, model), "toxicity")
    )


def test_fitting_uses_minimal_driver_memory(spark, model):
    texts = [
        make_toxic_text(n, INSULTS[n % 5], 600) if n % 4 == 0 else generate_text(n, 600)
        for n in range(400)
    ]
    is_toxic = np.arange(400) % 4 == 0
    docs = make_documents_df(spark, texts)
    labels_df = make_df(spark, list(enumerate(map(int, is_toxic))), LABELS_SCHEMA)
    tracemalloc.start()
    try:
        fitted_model = fit_toxicity(docs, labels_df, steps=5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 << 20

    texts = pa.array(texts)
    reference_model = train_network(texts, is_toxic, 0.25, steps=5)
    assert fitted_model.scores(texts) == pytest.approx(
        reference_model.scores(texts), abs=1e-5
    )
