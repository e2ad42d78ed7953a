import numpy as np
import pytest

from rolebook.llm import gru
from rolebook.llm.language import LanguageModel
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id in range(40)
        for lang in ("ka", "zh")
    ]
    return LanguageModel.fit(
        with_conflicting_columns(documents(spark, rows + make_edge_case_documents())),
        updates=60,
    )


@pytest.fixture
def network():
    return gru.GruNetwork(
        *(
            weights.astype(float)
            for weights in gru.init_network(3, 4, np.random.default_rng(1))
        )
    )


def reference_forward_pass(network, text):
    def iter_hidden_states(direction, symbols):
        state = np.zeros(4)
        for symbol in symbols:
            gate_inputs, weights = (
                network.inputs[:, 256 * direction + symbol],
                network.recurrent[:, direction],
            )
            update_gate, reset_gate = (
                1 / (1 + np.exp(-gate_inputs[gate] - state @ weights[gate]))
                for gate in (0, 1)
            )
            state = update_gate * state + (1 - update_gate) * np.tanh(
                gate_inputs[2] + reset_gate * (state @ weights[2])
            )
            yield state

    for forward, backward in zip(
        iter_hidden_states(0, text), reversed(list(iter_hidden_states(1, text[::-1])))
    ):
        exp_logits = np.exp(
            network.outputs[0] @ forward
            + network.outputs[1] @ backward
            + network.bias[:, 0]
        )
        yield exp_logits / exp_logits.sum()


@pytest.mark.parametrize("memory, error", [(0, 1e-7), (6, 1e-3)])
def test_pooled_probabilities_match_reference_forward_pass(network, memory, error):
    network.inputs[0] += memory
    texts = [
        b"a",
        generate_text(1, 400, "zh").encode(),
        b"x" * gru.WINDOW_BYTES,
        b"y" * (gru.WINDOW_BYTES + 1),
    ]
    for text, pooled in zip(
        texts, gru.pooled_probabilities(network, texts, np.ones(256, bool))
    ):
        assert pooled == pytest.approx(
            np.mean(list(reference_forward_pass(network, text)), 0), abs=error
        )


def test_backpropagation_matches_finite_differences(network):
    windows, text_indices = gru.split_into_windows(
        [b"short", generate_text(2, 15).encode(), "ść".encode()], gru.EXAMPLE_BYTES
    )
    initial_states = gru.zero_states(network, len(text_indices)) + 0.3
    _, gradient, _ = gru.loss_and_gradient(
        network, windows, text_indices, initial_states
    )
    for name, weights in network._asdict().items():
        delta = 1e-6 * np.random.default_rng(2).normal(size=weights.shape)
        perturbed_networks = (
            network._replace(**{name: weights + sign * delta}) for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            gru.loss_and_gradient(perturbed, windows, text_indices, initial_states)[0]
            for perturbed in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(getattr(gradient, name) * delta), rel=1e-5
        ), name


def test_score_is_fraction_of_full_text_in_predicted_language(spark, model):
    ka_text = generate_text(1, 2_000)
    zh_text = generate_text(2, 4_000, "zh")
    docs_df = documents(
        spark, [(1, f"{ka_text} {zh_text}", "ka"), (2, ka_text.upper(), "zh")]
    )
    mixed_row, uppercase_row = sorted(model.identify(docs_df).collect())
    assert mixed_row.lang_pred == "zh" and (
        uppercase_row.lang_pred,
        round(uppercase_row.score),
    ) == ("ka", 1)
    assert mixed_row.score == pytest.approx(
        len(zh_text.encode()) / len(mixed_row.text.encode()), abs=0.02
    )
    assert values(model.keep_identified(docs_df, min_score=0.9), "doc_id") == [2]


def test_rejects_text_in_script_unseen_during_training(spark, model):
    docs_df = documents(
        spark,
        [
            (1, "渡轮清晨从北码头出发。" * 9),
            (2, "Паром уходит на рассвете. " * 9),
            (3, generate_text(3, 40) + " 码头"),
        ],
    )
    assert set(values(model.identify(docs_df), "lang_pred")) <= {"ka", "zh"}
    assert values(model.keep_identified(docs_df), "doc_id") == [3]


def test_ties_resolve_to_first_language(spark, network):
    uniform_model = LanguageModel(
        ("a", "b", "c"), network._replace(outputs=0 * network.outputs), b"kai"
    )
    assert values(
        uniform_model.identify(documents(spark, [(1, "kaki")])), "lang_pred", "score"
    ) == [("a", 0.3333)]


def test_handles_edge_case_rows(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), (7, "12 + 3 = 15 😀")])
    )
    predictions_df = model.identify(docs_df)
    assert values(
        predictions_df.filter("lang_pred = 'und' AND score = 0"), "doc_id"
    ) == [None, 1, 2, 3, 7]
    expected = [(None, "zh"), (4, "ka"), (5, "zh"), (5, "zh"), (6, "ka"), (6, "ka")]
    assert (
        values(predictions_df.filter("score > 0.9"), "doc_id", "lang_pred") == expected
    )
    filtered_df = model.keep_identified(docs_df)
    assert filtered_df.schema == docs_df.schema and values(filtered_df, "doc_id") == [
        doc_id for doc_id, _ in expected
    ]
    assert model.identify(documents(spark, [])).collect() == []


def test_model_without_labeled_text_predicts_und_and_keeps_alphabetic_text(spark):
    docs_df = documents(spark, [(1, "kaki"), (2, "42", "ka")])
    model = LanguageModel.fit(docs_df)
    assert values(model.identify(docs_df), "lang_pred", "score") == [("und", 0.0)] * 2
    assert values(model.keep_identified(docs_df), "doc_id") == [1]
