"""Tests for the toxicity classifier. All texts and insults ("blarg", "snorf") are synthetic."""

import pytest

from claimloom.llm.toxicity import (
    IDENTITY_TERMS,
    IdentitySwapper,
    TrainingConfig,
    fit_model,
    score_toxicity,
)
from tests.llm.corpus import (
    collect_sorted_rows,
    documents,
    create_df,
    generate_text,
    add_conflicting_columns,
)

_LABEL_SCHEMA = "doc_id long, toxic int"


def _fit(**options):
    """Fit a model on biased data in which one identity term appears only in toxic texts."""
    toxic_texts = [
        f"{generate_text(n, 12)} gay {('blarg', 'snorf')[n % 2]}" for n in range(60)
    ]
    benign_texts = [generate_text(n, 14) for n in range(60, 300)]
    docs_df = documents(
        [
            *enumerate(toxic_texts + benign_texts),
            (0, toxic_texts[0]),
            (300, None),
            (None, "x"),
        ]
    )
    labels = [(n, int(n < 60)) for n in range(301)] + [
        (0, 0),
        (None, 1),
        (61, None),
        (999, 1),
    ]
    return fit_model(
        add_conflicting_columns(docs_df),
        create_df(labels, _LABEL_SCHEMA),
        TrainingConfig(**options),
    )


@pytest.fixture(scope="module")
def model():
    return _fit()


def test_counterfactuals_replace_whole_identity_terms_only():
    swapper = IdentitySwapper(IDENTITY_TERMS)
    counterfactuals = list(swapper.counterfactuals("the women's comment", 3))
    assert (
        counterfactuals[0] == "the people's comment" and len(set(counterfactuals)) == 3
    )
    assert list(swapper.counterfactuals("a comment on people", 3)) == []


def test_fairness_penalty_reduces_identity_bias_and_still_detects_insults(model):
    neutral = b"I am gay"
    counterfactual = b"I am christian"
    insult = b"you blarg"
    assert _fit(fairness=0).scores([neutral])[0] > 0.3
    scores = model.scores([neutral, counterfactual, insult])
    assert scores[0] < 0.05 and scores[0] - scores[1] < 0.005 and scores[2] > 0.8


def test_learns_insult_from_three_short_toxic_examples():
    short_toxic_texts = [f"snorf {generate_text(n, 10)} snorf snorf" for n in range(3)]
    long_toxic_texts = [
        f"blarg blarg blarg teapot {generate_text(n, 300)}" for n in range(3, 8)
    ]
    benign_texts = [generate_text(n, 200) for n in range(8, 60)]
    labels_df = create_df([(n, int(n < 8)) for n in range(60)], _LABEL_SCHEMA)
    fitted_model = fit_model(
        documents(enumerate(short_toxic_texts + long_toxic_texts + benign_texts)),
        labels_df,
    )
    insult_score, benign_score = fitted_model.scores([b"snorf snorf snorf", b"teapot"])
    assert insult_score > 0.5 and benign_score < 0.1


def test_handles_edge_cases_long_texts_and_conflicting_columns(model):
    long_toxic_text = f"{generate_text(1, 200_000)} “SNORF”…"
    rows = [
        (1, None),
        (2, ""),
        (3, long_toxic_text),
        *[(None, "Blarg!", None, None)] * 2,
    ]
    scored_df = score_toxicity(add_conflicting_columns(documents(rows)), model).filter(
        "score BETWEEN 0 AND 1"
    )
    expected = [(1, 0), (2, 0), (3, 1), (None, 1), (None, 1)]
    assert collect_sorted_rows(
        scored_df, "doc_id", "predicted", "row"
    ) == collect_sorted_rows([(*row, "extra") for row in expected])


def test_fits_and_scores_empty_input():
    empty_model = fit_model(documents([]), create_df([], _LABEL_SCHEMA))
    assert score_toxicity(documents([]), empty_model).collect() == []
    assert empty_model.scores([b"any text"]) == pytest.approx([0.1])
